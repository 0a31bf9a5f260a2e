"""URL classification using host/path rules, with a token-based classifier as the fallback.

Hostnames often concatenate words, so they are segmented with a unigram Viterbi search. Multinomial
naive Bayes then scores the host and path tokens. The vocabulary and model are DataFrames applied
through joins, so neither has a size limit.
"""

import math
import string
from collections import defaultdict
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    exp,
    explode,
    explode_outer,
    expr,
    least,
    left,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    size,
    split,
    startswith,
    struct,
    translate,
    unhex,
    when,
)

from marginbook.operators.skew import join_skewed, join_salted
from marginbook.sinks import materialize

ADDRESS_KEY = ["host", "path"]
LETTERS_PATTERN = r"\p{L}+"
MAX_WORD_LENGTH = 24
# Each additional letter makes an out-of-vocabulary word ten times less likely.
UNKNOWN_LETTER_COST = math.log(10)
# Minimum relative frequency of each word explicitly added to the vocabulary.
ADDED_WORD_SHARE = 1e-4
SMOOTHING = 0.1
# Matches scripts, styles, tags and entities, plus hostnames, which would pollute the vocabulary.
NON_PROSE_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1|\z)[^<>]*+>?|<[^<>]*+>|&\w++;"
    r"|(?<![\w-])[\w-]++\.\w[\w.-]*+"
)


def split_url(url: Column | str) -> dict[str, Column]:
    """Extract the ASCII-lowercased ``host`` and the ``path``. Both are empty without ``://``."""
    host, path = (
        coalesce(regexp_extract(url, r"://([^/?#]*)([^?#]*)", group), lit(""))
        for group in (1, 2)
    )
    return {
        "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": path,
    }


def count_words(pages: DataFrame, added: Sequence[str] = ()) -> DataFrame:
    """Build a vocabulary (word, count) from the text in ``html`` plus the ``added`` words."""
    text = lower(regexp_replace("html", NON_PROSE_PATTERN, " "))
    words = pages.select(explode(_extract_letter_runs(text)).alias("word"))
    counts = materialize(words.groupBy("word").count())
    min_count = max(1, round(_total_word_count(counts) * ADDED_WORD_SHARE))
    added_word = explode(lit(list(added)).cast("array<string>"))
    added_counts = pages.sparkSession.range(1, numPartitions=1).select(
        added_word, lit(min_count)
    )
    return counts.where(
        ~col("word").isin(list(added)) | (col("count") > min_count)
    ).union(added_counts)


def tokenize_urls(urls: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return ``host_words`` and ``path_words`` for each distinct host and path in ``url``.

    ``vocabulary`` has ``word`` and ``count`` columns; duplicate words use the highest count.
    Each host is segmented once, regardless of how many URLs share it.
    """
    parts = split_url("url")
    addresses = materialize(
        urls.select([parts[name].alias(name) for name in ADDRESS_KEY]).distinct()
    )
    hosts = materialize(_segment_hosts(addresses.select("host").distinct(), vocabulary))
    with_path_words = addresses.withColumn(
        "path_words", _extract_letter_runs(lower("path"))
    )
    return materialize(join_salted(with_path_words, hosts, ["host"]))


def label_by_words(addresses: DataFrame, blocked_words: Sequence[str]) -> DataFrame:
    """Generate weak labels for unlabelled URLs: ``blocked`` if the host has a blocked word."""
    blocklist = lit(list(blocked_words)).cast("array<string>")
    return addresses.withColumn("blocked", arrays_overlap("host_words", blocklist))


def score_addresses(addresses: DataFrame, examples: DataFrame) -> DataFrame:
    """Add ``score``, the naive Bayes probability of being blocked, to `tokenize_urls` output.

    ``examples`` is `tokenize_urls` output with a boolean ``blocked`` label. Every row with a
    non-null label is used for training, and words unseen in training are ignored. If only one class
    is present, it gets probability 1; with no examples, nothing is blocked.
    """
    words = concat("host_words", "path_words")
    class_counts = expr("count_if(blocked) AS blocked"), expr(
        "count_if(NOT blocked) AS allowed"
    )
    labelled = examples.where("blocked IS NOT NULL")
    labelled_words = labelled.select("blocked", explode(words).alias("word"))
    counts = materialize(labelled_words.groupBy("word").agg(*class_counts))
    num_blocked, num_allowed = labelled.agg(*class_counts).first()
    if not (num_blocked and num_allowed):
        return addresses.withColumn("score", lit(float(num_blocked > 0)))

    smoothed_blocked = col("blocked") + SMOOTHING
    smoothed_allowed = col("allowed") + SMOOTHING
    total_blocked, total_allowed = counts.agg(
        F.sum(smoothed_blocked), F.sum(smoothed_allowed)
    ).first()
    likelihood_ratio = (smoothed_blocked / total_blocked) / (
        smoothed_allowed / total_allowed
    )
    weights = counts.select("word", log(likelihood_ratio).alias("weight"))
    occurrences = addresses.select(
        *ADDRESS_KEY, "host_words", explode_outer(words).alias("word")
    )
    # Decimal sums are order-independent, so the verdict never depends on partitioning.
    log_ratio = coalesce(
        F.sum(col("weight").cast("decimal(18,9)")).cast("double"), lit(0.0)
    )
    score = 1 / (1 + exp(-log_ratio - math.log(num_blocked / num_allowed)))
    weighted = join_skewed(occurrences, weights, ["word"], "left")
    scores = weighted.groupBy(*ADDRESS_KEY, "host_words").agg(score.alias("score"))
    return scores.withColumn("path_words", _extract_letter_runs(lower("path")))


def classify_urls(pages: DataFrame, rules: DataFrame, scores: DataFrame) -> DataFrame:
    """Classify the URL of each row in ``pages`` (page_id, url) as ``allow`` or ``block``.

    A rule in ``rules`` (host, path, verdict) matches its host and all subdomains by path prefix.
    The longest rule takes precedence, with ties going to the longer host, then to ``block``. Rules
    containing nulls are ignored. If no rule matches, a URL is blocked when its score in ``scores``
    (from `score_addresses`) exceeds 0.5.

    Returns one row per input row, including duplicates and null IDs: ``page_id``, ``host``,
    ``path``, ``rule``, ``verdict``, ``score`` and ``host_words``. A null or empty URL has an empty
    host and path, and long URLs are not truncated. Empty input returns no rows. Extra columns are
    ignored.
    """
    parsed = pages.select("page_id", "url").withColumns(split_url("url")).drop("url")
    rule_matches = _match_rules(parsed.select(ADDRESS_KEY).distinct(), rules)
    lookup = rule_matches.join(
        scores.select(*ADDRESS_KEY, "score", "host_words"), ADDRESS_KEY, "full"
    )
    joined = join_salted(parsed, lookup, ADDRESS_KEY, "left")
    model_verdict = when(col("score") > 0.5, "block").otherwise("allow")
    return joined.withColumn("verdict", coalesce("verdict", model_verdict))


def segment_words(
    text: str, matches: Iterable[tuple[int, int, float]], unknown_cost: float
) -> list[str]:
    """Return the minimum-cost word segmentation of ``text`` using the Viterbi algorithm.

    ``matches`` lists (start, length, cost) for each vocabulary word in the text. Any other run of
    letters costs ``unknown_cost`` plus a per-letter penalty. Non-letters are zero-cost separators.
    """
    matches_by_end = defaultdict(list)
    for start, length, cost in matches:
        matches_by_end[start + length].append((start, cost))
    # ``best`` holds (minimum cost, start of the last word) for each position. ``best_unknown``
    # holds the same for the current position, given that the last word is out of vocabulary.
    best, best_unknown = [(0.0, 0)], (math.inf, 0)
    for pos, character in enumerate(text):
        if character.isalpha():
            cost, start = min(best_unknown, (best[pos][0] + unknown_cost, pos))
            best_unknown = cost + UNKNOWN_LETTER_COST, start
            candidates = (
                (best[start][0] + cost, start)
                for start, cost in matches_by_end[pos + 1]
            )
            best.append(min([best_unknown, *candidates]))
        else:
            best_unknown = math.inf, 0
            best.append((best[pos][0], pos))
    tokens, end = [], len(text)
    while end:
        tokens.append(text[best[end][1] : end])
        end = best[end][1]
    return [token for token in reversed(tokens) if token.isalpha()]


def _extract_letter_runs(text: Column) -> Column:
    return regexp_extract_all(text, lit(LETTERS_PATTERN), 0)


def _total_word_count(vocabulary: DataFrame) -> int:
    return vocabulary.agg(F.sum("count")).first()[0] or 1


def _segment_hosts(hosts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Join each host's candidate substrings to the vocabulary and select the best segmentation."""
    vocabulary = vocabulary.where("count > 0").select("word", "count")
    log_total = math.log(_total_word_count(vocabulary))

    @arrow_udf("array<string>")
    def segment_udf(hostnames: pa.Array, match_lists: pa.Array) -> pa.Array:
        segmentations = (
            segment_words(
                hostname, (match.values() for match in matches or []), log_total
            )
            for hostname, matches in zip(hostnames.to_pylist(), match_lists.to_pylist())
        )
        return pa.array(segmentations, pa.list_(pa.string()))

    # Key substrings by a hash of the host to keep rows small even for extremely long hostnames.
    keyed_hosts = hosts.withColumn("host_key", unhex(sha2("host", 256)))
    runs = regexp_extract_all(
        "host", lit(rf"(?s)(?=(\p{{L}}{{0,{MAX_WORD_LENGTH}}}))."), 1
    )
    substrings = (
        keyed_hosts.select("host_key", posexplode(runs).alias("start", "run"))
        .where("run != ''")
        .withColumn("length", explode(sequence(lit(1), F.length("run"))))
        .select("host_key", "start", "length", left("run", "length").alias("word"))
    )
    match_struct = struct("start", "length", (log_total - log("count")).alias("cost"))
    by_host = join_skewed(substrings, vocabulary, ["word"]).groupBy("host_key")
    joined = keyed_hosts.join(
        by_host.agg(collect_set(match_struct).alias("known")), "host_key", "left"
    )
    return joined.select("host", segment_udf("host", "known").alias("host_words"))


def _match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence ``rule`` and its ``verdict`` for each matched address."""
    valid_rules = rules.selectExpr(
        "host AS domain", "path AS prefix", "verdict"
    ).dropna()
    max_depth = valid_rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    depths = sequence(lit(1), least(size(split("host", r"\.")), lit(max_depth)))
    domains = addresses.withColumn("depth", explode(depths))
    domains = domains.select(
        *ADDRESS_KEY, expr("substring_index(host, '.', -depth) AS domain")
    )
    matches = join_skewed(domains, valid_rules, ["domain"]).where(
        startswith("path", "prefix")
    )
    rule = concat("domain", "prefix")
    precedence = struct(
        F.length(rule), F.length("domain"), rule.alias("rule"), "verdict"
    )
    best_matches = matches.groupBy(ADDRESS_KEY).agg(F.max(precedence).alias("winner"))
    return best_matches.select(*ADDRESS_KEY, "winner.rule", "winner.verdict")
