"""Assign documents to shards balanced by bytes, tokens and rows.

Identical texts form a group that is never split. A group's load is its fraction of the corpus in
each of the three measures. In descending order of load, each group goes to the bin that maximizes
the dot product of its load and the remaining capacity (Panigrahy et al., "Heuristics for Vector Bin
Packing", 2011).

The heuristic is sequential, so it runs in two stages. Groups are hashed into packing partitions
(``lane``), each of which packs its groups into as many local bins (``parcel``) as there are shards.
The local bins, whose number doesn't depend on the data, are then packed into the shards.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    struct,
    unhex,
    xxhash64,
)

from marginbook.functions.names import quote_identifier
from marginbook.llm.texts import text_bytes
from marginbook.operators.ordering import RangePartitionedGroups
from marginbook.operators.skew import join_salted
from marginbook.sinks import materialize

NUM_PACKING_PARTITIONS = 256
# Byte imbalance allowed in order to balance tokens and rows, as a fraction of one bin's capacity.
BYTES_TOLERANCE = 0.03
MEASURES = ("size", "tokens", "rows")
PLACEMENT_COLUMNS = ("size", "tokens", "shard", "slot")


class Bins:
    """Equal-sized bins with combined capacity ``total_load``, whose first dimension is bytes."""

    def __init__(self, count: int, total_load: np.ndarray):
        self.residual = np.tile(total_load / count, (count, 1))
        self.slack = BYTES_TOLERANCE * total_load[0] / count

    def place(self, load: np.ndarray) -> int:
        """Add ``load`` to the best bin with enough free bytes and return the bin's index.

        Falls back to the bin with the most free bytes. A bin may overflow as long as it stays
        within ``slack`` of the emptiest bin. This keeps bytes balanced even when a huge group of
        short texts makes it impossible to balance row counts.
        """
        free_bytes = self.residual[:, 0]
        max_free = free_bytes.max()
        is_eligible = free_bytes >= min(
            load[0] - max(self.slack - max_free, 0), max_free
        )
        best_bin = int(np.where(is_eligible, self.residual @ load, -np.inf).argmax())
        self.residual[best_bin] -= load
        return best_bin


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    keep: Sequence[str] = (),
    lanes: int = NUM_PACKING_PARTITIONS,
) -> DataFrame:
    """Assign every row of ``docs`` (doc_id, text) to a shard, including duplicates and null ids.

    Returns ``doc_id``, the ``keep`` columns, then ``size`` (UTF-8 bytes plus 1), ``tokens``
    (whitespace-delimited token count), ``shard`` and ``slot``. The last four replace any ``keep``
    columns of the same name. ``slot`` is the zero-based row number within a shard, in deterministic
    pseudorandom order; only rows with the same id and text may swap between runs.

    Null text is treated as empty, and empty input returns no rows. Groups are never split, so a
    very long or heavily duplicated text can overfill a shard. ``lanes``, the number of packing
    partitions, limits parallelism, and ``lanes * num_shards`` bounds the rows collected to the
    driver.
    """
    if num_shards < 1 or lanes < 1:
        raise ValueError("shards and lanes must be positive")
    col_names = dict.fromkeys(["doc_id", *keep])
    passthrough_cols = [
        quote_identifier(name)
        for name in col_names
        if name.lower() not in PLACEMENT_COLUMNS
    ]
    raw_bytes = text_bytes("text")
    rows = materialize(
        docs.select(
            struct(*passthrough_cols).alias("kept"),
            unhex(md5(raw_bytes)).alias("group"),
            xxhash64("doc_id", raw_bytes).alias("draw"),
            monotonically_increasing_id().alias("row"),
            (length(raw_bytes).cast("long") + 1).alias("size"),
            regexp_count(raw_bytes.cast("string"), lit(r"\S+"))
            .cast("long")
            .alias("tokens"),
            lit(1).alias("rows"),
        )
    )
    groups = _sum_measures(rows, "group").withColumn(
        "lane", pmod(xxhash64("group"), lit(lanes))
    )
    packed_groups = materialize(
        _pack_within_partitions(materialize(groups), num_shards)
    )
    shard_lookup = broadcast(_assign_parcels_to_shards(packed_groups, num_shards))
    binned_rows = join_salted(rows, packed_groups.select("group", "parcel"), ["group"])
    # Range-partition before numbering so no task sorts a whole shard or a heavily duplicated row.
    partitioned = RangePartitionedGroups.of(
        binned_rows.join(shard_lookup, "parcel"), ["shard"], ["draw", "row"]
    )
    numbered = partitioned.with_row_number("place").rows.withColumn(
        "slot", col("place") - 1
    )
    return numbered.select(
        *(f"kept.{name}" for name in passthrough_cols), *PLACEMENT_COLUMNS
    )


def write_shards(
    docs: DataFrame,
    output_dir: str,
    num_shards: int,
    lanes: int = NUM_PACKING_PARTITIONS,
) -> None:
    """Write all columns as Parquet to new ``shard=N`` partition directories.

    Each file holds a contiguous range of slots. Extra columns may have any name and type,
    including maps and variants.
    """
    sharded = assign_shards(docs, num_shards, docs.columns, lanes)
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)


def _sum_measures(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(*(F.sum(name).alias(name) for name in MEASURES))


def _to_load_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack([table[name].to_numpy() for name in MEASURES])


def _pack_within_partitions(groups: DataFrame, num_shards: int) -> DataFrame:
    """Assign each group to a local bin (``parcel``).

    Each packing partition is streamed, so only its bins are held in memory.
    """
    partition_totals = _sum_measures(groups, "lane").toArrow()
    corpus_totals = np.maximum(_to_load_matrix(partition_totals).sum(axis=0), 1)
    partition_loads = dict(
        zip(
            partition_totals["lane"].to_pylist(),
            _to_load_matrix(partition_totals) / corpus_totals,
        )
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_partition = bins = None
        for batch in batches:
            bin_ids = []
            for partition, load in zip(
                batch["lane"].to_pylist(), _to_load_matrix(batch) / corpus_totals
            ):
                if partition != current_partition:
                    current_partition = partition
                    bins = Bins(num_shards, partition_loads[partition])
                bin_ids.append(partition * num_shards + bins.place(load))
            yield batch.append_column("parcel", pa.array(bin_ids, pa.int64()))

    weight = sum(col(name) / int(total) for name, total in zip(MEASURES, corpus_totals))
    ordered = groups.repartition("lane").sortWithinPartitions(
        "lane", weight.desc(), "group"
    )
    return ordered.mapInArrow(
        pack_batches, groups.withColumn("parcel", col("lane")).schema
    )


def _assign_parcels_to_shards(groups: DataFrame, num_shards: int) -> DataFrame:
    """Return a lookup table from local bin (``parcel``) to ``shard``."""
    bin_totals = _sum_measures(groups, "parcel").toArrow().sort_by("parcel")
    loads = _to_load_matrix(bin_totals) / np.maximum(
        _to_load_matrix(bin_totals).sum(axis=0), 1
    )
    order = np.argsort(-loads.sum(axis=1), kind="stable")
    shard_bins = Bins(num_shards, loads.sum(axis=0))
    shard_ids = pa.array([shard_bins.place(load) for load in loads[order]], pa.int32())
    assignments = pa.table(
        {"parcel": bin_totals["parcel"].to_numpy()[order], "shard": shard_ids}
    )
    return groups.sparkSession.createDataFrame(assignments)
