"""Detect benchmark contamination in documents, even if numbers, names and units were changed.

Documents and benchmark items are normalized to templates in which such values become typed
placeholders (slots). Sliding windows over the templates are joined by hash. Matching windows with
the same relative offset form an alignment, which counts only if its substitutions are consistent:
each item value maps to a single document value, and distinct names map to distinct names.

A common phrase shared by many items would join each of them to every document that contains it. To
avoid this fan-out, an item's most frequent windows are joined only to the candidate documents found
by its other windows. No matches are lost, because the deferred windows are limited to too few
tokens to form a match on their own.

Uses only built-in Spark functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    initcap,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from marginbook.llm.texts import row_key, sanitize_text
from marginbook.sinks import materialize

WINDOW_TOKENS = 8
SEGMENT_WINDOWS = 64
# Items with fewer tokens are too short to indicate contamination.
MIN_ITEM_TOKENS = 4
# Above this many distinct windows (8 bytes each), use a shuffle join instead of a broadcast.
MAX_BROADCAST_WINDOWS = 5_000_000

TOKEN_PATTERN = r"[\p{L}\p{M}]+|[0-9]+(?:[.,][0-9]+){0,8}|[\p{N}\p{Sc}%°]"
NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"
PRONOUN = "<pronoun>"
PLACEHOLDERS = (NUMBER, NAME, UNIT)

# Numbers that are written as words.
NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen""".split()
)
# Units of length, mass, volume, time, speed, temperature and money.
UNITS = """mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres inch
    inches foot feet ft yard yards mile miles mg g kg gram grams kilogram kilograms ton tons ounce
    ounces oz pound pounds lb lbs ml liter liters litre litres gallon gallons cup cups second
    seconds minute minutes hour hours day days week weeks month months year years mph kph ° degree
    degrees % percent $ € £ ¥ ₽ cent cents dollar dollars euro euros rouble roubles yen""".split()
# Pronouns that change along with a name.
PRONOUNS = "he she him her his hers himself herself".split()
# Words that are capitalised because they start a sentence, and are not treated as names.
SENTENCE_STARTERS = """a after all an and are as at before but by calculate can compute did do does each find
    for from given how if in is it let no of on or so solve suppose that the then there these they
    this to was we what when where which while who why with you""".split()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_TOKENS,
    min_tokens: int = 13,
    min_coverage: float = 0.8,
    min_consistency: float = 0.85,
) -> DataFrame:
    """Find the ``benchmark`` items (item_id, text) contained in each of ``docs`` (doc_id, text).

    A document contains an item if alignments cover at least ``min_tokens`` of the item's tokens, or
    a ``min_coverage`` fraction of them. An alignment counts if at least ``min_consistency`` of its
    distinct slot substitutions are consistent. Punctuation and whitespace are ignored, and
    all-lowercase or all-uppercase copies also match. Items shorter than ``window`` must match in
    full.

    Returns ``doc_id``, ``item_id``, ``matched_tokens``, ``coverage``, ``changed_slots``, the minimum
    ``consistency``, and ``first_token``, the zero-based index of the first matching document token.
    Texts are never truncated; null or empty texts and empty tables produce no matches. Duplicate
    rows of ``docs`` are reported once, null ids stay null, and duplicate items are reported under
    their smallest id. Other columns are ignored.
    """
    matches = _find_matches(
        docs, benchmark, window, min_tokens, min_coverage, min_consistency
    )
    return matches.select("document.doc_id", *matches.columns[1:])


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_TOKENS,
    min_tokens: int = 13,
    min_coverage: float = 0.8,
    min_consistency: float = 0.85,
) -> DataFrame:
    """Drop the rows of ``docs`` that `find_contamination` flags, preserving all columns.

    Each row is evaluated on its own text, even if its id is duplicated or null.
    """
    matches = _find_matches(
        docs, benchmark, window, min_tokens, min_coverage, min_consistency
    )
    contaminated = materialize(matches.select("document").distinct())
    return docs.join(
        contaminated, row_key(docs) == contaminated["document"], "left_anti"
    )


def with_template(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with its lowercase ``tokens`` and a ``template`` of the same length."""
    raw_tokens = regexp_extract_all(sanitize_text("text"), lit(TOKEN_PATTERN), 0)
    tokenized = texts.withColumn("text", raw_tokens).withColumn(
        "tokens", transform("text", lower)
    )
    return tokenized.withColumn(
        "template", zip_with("text", "tokens", _canonicalize_token)
    ).drop("text")


def _canonicalize_token(spelt: Column, token: Column) -> Column:
    is_name = (
        (spelt != token)
        & spelt.rlike(r"^\p{Lu}\p{Ll}")
        & ~token.isin(SENTENCE_STARTERS)
    )
    return (
        when(
            F.ascii(token).between(ord("0"), ord("9")) | token.isin(NUMBER_WORDS),
            NUMBER,
        )
        .when(token.isin(UNITS), UNIT)
        .when(token.isin(PRONOUNS), PRONOUN)
        .when(is_name, NAME)
        .otherwise(token)
    )


def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    min_tokens: int,
    min_coverage: float,
    min_consistency: float,
) -> DataFrame:
    item_windows = materialize(_item_windows(benchmark, window))
    doc_windows = materialize(_document_windows(docs, item_windows))
    hits = _match_windows(
        doc_windows,
        materialize(_flag_common_phrases(item_windows, min_tokens, min_coverage)),
    )
    consistent = _alignments(hits).where(col("consistency") >= min_consistency)
    pairs = consistent.select(
        "document", "item", "shift", "consistency", inline("pairs")
    )
    changed_position = when(col("item_token") != col("token"), col("place"))
    matches = pairs.groupBy("document", "item").agg(
        size(collect_set("place")).alias("matched_tokens"),
        (size(collect_set("place")) / col("item.length")).alias("coverage"),
        size(collect_set(changed_position)).alias("changed_slots"),
        F.min("consistency").alias("consistency"),
        F.min(col("place") + col("shift")).alias("first_token"),
    )
    meets_threshold = (col("matched_tokens") >= min_tokens) | (
        col("coverage") >= min_coverage
    )
    return matches.where(meets_threshold).select(
        "document", "item.item_id", *matches.columns[2:]
    )


def _sliding_windows(templates: DataFrame, key_col: str) -> DataFrame:
    """Return every window of ``width`` tokens, with its template and template hash.

    Texts are first split into short, overlapping segments, so that no query plan can copy the full
    text once per window.
    """

    def slice_arrays(start: Column, length: Column) -> list[Column]:
        return [
            F.slice(name, start + 1, length).alias(name)
            for name in ("tokens", "template")
        ]

    def build_segment(start: Column) -> Column:
        return struct(
            start.alias("first"), *slice_arrays(start, width + SEGMENT_WINDOWS - 1)
        )

    width, offset = col("width"), col("offset")
    last_start = size("template") - width
    segment_starts = when(
        last_start >= 0, sequence(lit(0), last_start, lit(SEGMENT_WINDOWS))
    )
    return (
        templates.select(
            key_col, width, inline(transform(segment_starts, build_segment))
        )
        .withColumn("offset", explode(sequence(lit(0), last_start)))
        .select(
            key_col,
            (col("first") + offset).alias("start"),
            *slice_arrays(offset, width),
        )
        .withColumn("hash", xxhash64("template"))
    )


def _window_match_key() -> Column:
    """Build a window's join key: its template, or its tokens if it is mostly placeholders.

    A template that is mostly placeholders would match any table of values.
    """
    slot_count = size(F.filter("template", lambda kind: kind.isin(*PLACEHOLDERS)))
    literal_tokens = when(slot_count * 3 > size("template") * 2, col("tokens"))
    # A nullable join key would be null-checked, and so computed, for every window in the corpus.
    return coalesce(literal_tokens, "template", array())


def _item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    deduplicated = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    items = with_template(deduplicated.withColumn("text_hash", xxhash64("text")))
    # Name detection is case-sensitive, so add a caseless variant and one with an initial capital.
    caseless = zip_with("tokens", "tokens", _canonicalize_token)
    first_token = col("tokens")[0]
    template_tail = F.slice("template", 2, size("template"))
    capitalised = array_prepend(
        template_tail, _canonicalize_token(initcap(first_token), first_token)
    )
    templates = items.where(size("tokens") >= MIN_ITEM_TOKENS).select(
        struct("item_id", "text_hash", size("tokens").alias("length")).alias("item"),
        least(size("tokens"), lit(window)).alias("width"),
        "tokens",
        explode(array("template", caseless, capitalised)).alias("template"),
    )
    windows = (
        _sliding_windows(templates, "item")
        .distinct()
        .withColumn("pattern", _window_match_key())
    )
    return windows.withColumnsRenamed({"start": "item_start", "tokens": "item_tokens"})


def _flag_common_phrases(
    item_windows: DataFrame, min_tokens: int, min_coverage: float
) -> DataFrame:
    """Set ``is_stock`` on each item's most frequent windows, too few to form a match on their own.

    Each token takes the highest frequency of the windows covering it. If a match requires n tokens,
    the threshold is the n-th highest of these, so the windows above it cover fewer than n tokens.
    """
    with_counts = item_windows.join(item_windows.groupBy("hash").count(), "hash")
    positions = explode(expr("sequence(item_start, item_start + size(template) - 1)"))
    required_tokens = least(floor(col("item.length") * min_coverage), lit(min_tokens))
    threshold = get(
        sort_array(collect_list("count"), asc=False), required_tokens.cast("int") - 1
    )
    item_thresholds = (
        with_counts.select("item", "count", positions.alias("place"))
        .groupBy("item", "place")
        .agg(F.max("count").alias("count"))
        .groupBy("item")
        .agg(threshold.alias("most"))
    )
    is_common = expr("(count > most) IS TRUE")
    return (
        with_counts.join(item_thresholds, "item")
        .withColumn("is_stock", is_common)
        .drop("count", "most")
    )


def _match_windows(doc_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Join matching windows for the document-item pairs that share more than common phrases."""
    join_keys = ["hash", "pattern"]
    distinctive_hits = doc_windows.join(item_windows.where("NOT is_stock"), join_keys)
    candidate_pairs = distinctive_hits.select("document", "item").distinct()
    common_windows = candidate_pairs.join(item_windows.where("is_stock"), "item")
    return distinctive_hits.unionByName(
        doc_windows.join(common_windows, ["document", *join_keys])
    )


def _document_windows(docs: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return the document windows whose hash occurs in the benchmark."""
    window_count, widths = item_windows.agg(
        count("*"), collect_set(size("template"))
    ).first()
    hashes = item_windows.select("hash").distinct()
    if window_count <= MAX_BROADCAST_WINDOWS:
        hashes = broadcast(hashes)
    templates = with_template(docs.select(row_key(docs).alias("document"), "text"))
    with_widths = templates.withColumn(
        "width", explode(lit(sorted(widths)).cast("array<int>"))
    )
    doc_windows = _sliding_windows(with_widths, "document").join(
        hashes, "hash", "left_semi"
    )
    return doc_windows.withColumn("pattern", _window_match_key()).drop("template")


def _alignments(hits: DataFrame) -> DataFrame:
    """Collect aligned token pairs and score slot consistency per document, item and shift.

    The collected data is bounded by the item's length, regardless of duplicate rows.
    """

    def build_token_pair(kind: Column, offset: Column) -> Column:
        return struct(
            (col("item_start") + offset).alias("place"),
            kind.alias("kind"),
            col("item_tokens")[offset].alias("item_token"),
            col("tokens")[offset].alias("token"),
        )

    def count_distinct(slots: Column, *fields: str) -> Column:
        values = transform(
            slots, lambda slot: concat_ws(" ", *(slot[f] for f in fields))
        )
        return size(array_distinct(values))

    shift = (col("start") - col("item_start")).alias("shift")
    pairs = array_distinct(
        flatten(collect_set(transform("template", build_token_pair)))
    )
    aligned = hits.groupBy("document", "item", shift).agg(pairs.alias("pairs"))
    slots = F.filter("pairs", lambda pair: pair["kind"].isin(*PLACEHOLDERS))
    name_slots = F.filter("pairs", lambda pair: pair["kind"] == NAME)
    substitution_count = count_distinct(slots, "item_token", "token")
    one_to_many = substitution_count - count_distinct(slots, "item_token")
    many_to_one = count_distinct(name_slots, "item_token", "token") - count_distinct(
        name_slots, "token"
    )
    conflict_rate = greatest(one_to_many, many_to_one) / greatest(
        substitution_count, lit(1)
    )
    return aligned.withColumn("consistency", 1 - conflict_rate)
