"""Joins on skewed keys, for data that can't be pre-aggregated."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from marginbook.functions.names import quote_identifier
from marginbook.sinks import materialize


def join_skewed(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with one row per key, using null-safe equality.

    Spark broadcasts a lookup that it knows is small, so it helps to `materialize` it first.
    Otherwise AQE splits skewed partitions, but only if both sides were shuffled specifically for
    this join and no downstream step relies on its output partitioning. Joining on a temporary
    struct of the keys, dropped immediately afterwards, guarantees both conditions.
    """
    join_key = struct(*keys)
    keyed_lookup = lookup.withColumn("_keys", join_key).drop(*keys)
    return (
        df.withColumn("_keys", join_key).join(keyed_lookup, "_keys", how).drop("_keys")
    )


def join_salted(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like `join_skewed`, but count rows per key first and salt the hot keys.

    AQE detects skew by compressed size, so it misses skew in narrow, near-identical rows. Here a
    key with more than one partition's share of the rows gets one salt value per share, and its
    ``lookup`` row is replicated for each. There are fewer hot keys than partitions, so they are
    broadcast. The salt is a hash of the row, which keeps it deterministic across task retries.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salts_per_key = ceil(
        count("*") * num_partitions / max(df.count(), num_partitions)
    ).alias("_salts")
    hot_keys = broadcast(
        materialize(df.groupBy(*keys).agg(salts_per_key).where("_salts > 1"))
    )
    num_salts = coalesce("_salts", lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            join_skewed(side, hot_keys, keys, "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    salted_df = add_salt(df, pmod(_row_hash(df.schema), num_salts))
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return join_skewed(salted_df, replicated_lookup, [*keys, "_salt"], how).drop(
        "_salt"
    )


def _row_hash(schema: StructType) -> Column:
    """Hash a row, casting it to a string if it has maps or variants, which Spark can't hash."""
    columns = [quote_identifier(name) for name in schema.names]
    if _is_hashable(schema):
        return xxhash64(*columns)
    return xxhash64(struct(*columns).cast("string"))


def _is_hashable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_hashable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_hashable(data_type.elementType)
    return not isinstance(data_type, MapType | VariantType)
