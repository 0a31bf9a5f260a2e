"""Fuzzy matching within edit distance 1, using an equi-join instead of pairwise comparison.

Two forms are one edit apart if deleting a character from one gives the other, or if deleting the
same position from both gives the same string. Each form is therefore keyed by itself and by each of
its single-character deletions. Reference forms are aggregated per key before the join, so even a
very common key produces only one row per query.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    md5,
    sequence,
    struct,
    unhex,
    when,
)

# Keys have separate namespaces: whole forms, deletions anywhere, deletions at position 1, 2, ...
_WHOLE = 0
_DELETE_ANYWHERE = -1


def match_within_one_edit(queries: DataFrame, reference: DataFrame) -> DataFrame:
    """Match each query to the closest reference forms, at edit distance 0 or 1 in code points.

    Both inputs must have a unique ``name`` and its ``form``; empty forms never match. The result
    has every query's ``name``, the first ``match`` in sort order, its ``distance`` and the number
    of ``candidates`` at that distance.
    """
    index = (
        _build_deletion_keys(
            reference.where("form != ''"), whole_in=[_WHOLE], cut_in=_DELETE_ANYWHERE
        )
        .groupBy("space", "key")
        .agg(F.min("name").alias("match"), count("*").alias("candidates"))
    )
    probes = _build_deletion_keys(
        queries, whole_in=[_WHOLE, _DELETE_ANYWHERE], cut_in=_WHOLE
    )
    is_match = expr("candidates IS NOT NULL AND NOT is_empty")
    is_exact_match = is_match & (col("space") == _WHOLE) & (col("position") == 0)

    def aggregate_matches(condition: Column, distance: int) -> Column:
        match = F.min(when(condition, col("match"))).alias("match")
        num_candidates = F.sum(when(condition, col("candidates")))
        fields = [match, lit(distance).alias("distance"), num_candidates.alias("count")]
        return when(num_candidates > 0, struct(*fields))

    # Force a sort-merge join: Spark estimates the index to be as small as the reference table and
    # would broadcast it, but it has two rows per character.
    return (
        probes.join(index.hint("merge"), ["space", "key"], "left")
        .groupBy("name")
        .agg(
            coalesce(
                aggregate_matches(is_exact_match, 0), aggregate_matches(is_match, 1)
            ).alias("best")
        )
        .selectExpr(
            "name",
            "best.match",
            "best.distance",
            "coalesce(best.count, 0) AS candidates",
        )
    )


def _build_deletion_keys(
    names: DataFrame, whole_in: list[int], cut_in: int
) -> DataFrame:
    """Generate join keys for each whole form (``position`` 0) and its single-character deletions.

    Whole forms go in the ``whole_in`` namespaces, and deletions in their position's namespace and
    ``cut_in``. Deleting any character in a run of repeats gives the same string, so only the first
    is emitted for ``cut_in``. This ensures that two different forms share at most one key. Keys are
    hashed to keep the shuffle size linear in the string length.
    """
    position = col("position")
    is_run_start = expr(
        "position = 1 OR substr(form, position, 1) != substr(form, position - 1, 1)"
    )
    namespaces = (
        when(position == 0, lit(whole_in))
        .when(is_run_start, array(position, lit(cut_in)))
        .otherwise(array(position))
    )
    deletion_variant = expr(
        "concat(left(form, position - 1), substr(form, position + 1))"
    )
    return (
        names.withColumn("position", explode(sequence(lit(0), length("form"))))
        .withColumns(
            {"key": unhex(md5(deletion_variant)), "is_empty": col("form") == ""}
        )
        .select(
            "name", "position", "is_empty", "key", explode(namespaces).alias("space")
        )
    )
