"""Parquet tables with atomic full overwrites, upserts by key and partition overwrites."""

from collections.abc import Collection, Sequence
from dataclasses import replace
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, collect_set, explode, expr, isnull, when
from pyspark.sql.types import StructType

from marginbook.files import SharedPath
from marginbook.sinks.versions import Version, Versions
from marginbook.sinks.workspace import materialize, scratch_scope

BUCKETS_SETTING = "spark.marginbook.buckets"
DEFAULT_BUCKETS = 2


class StoredTable:
    """A versioned table under ``root`` that is overwritten in full."""

    def __init__(self, spark: SparkSession, root: str, **layout: Any):
        self.spark = spark
        self.root = root
        self.versions = Versions(spark, root)
        self._layout = layout

    def exists(self) -> bool:
        return bool(self.versions.current())

    def read(self) -> DataFrame:
        base_version, *patches = self._current_versions()
        if patches:
            raise ValueError(f"{self.root} has patches; read it through open_table")
        return self.rows_in(base_version)

    def stage(self, rows: DataFrame, **details: Any) -> Version:
        """Write rows as a new version that is invisible to readers until committed."""
        version = self.versions.begin(
            schema=rows.schema.jsonValue(), **self._layout, **details
        )
        self._write(rows, version.data)
        return version

    def rows_in(self, version: Version) -> DataFrame:
        """Read the rows written in one version, whether or not it is committed."""
        schema = StructType.fromJson(version.details["schema"])
        return self.spark.read.schema(schema).parquet(version.data)

    def replace(self, rows: DataFrame) -> None:
        self.versions.commit(self.stage(rows))

    def _write(self, rows: DataFrame, path: str) -> None:
        rows.write.parquet(path)

    def _current_versions(self) -> list[Version]:
        versions = self.versions.current()
        if not versions:
            raise FileNotFoundError(f"there is no table at {self.root}")
        return versions


class KeyedTable(StoredTable):
    """A table that supports upserts by key, using null-safe key equality.

    It is partitioned by ``period``, an integer SQL expression over the keys, and by a hash bucket
    of the first key. ``spark.marginbook.buckets`` fixes the bucket count at table creation. An
    upsert reads and rewrites only the affected partitions; its commit references the versions that
    hold the rest.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        period: str = "0",
        **metadata: Any,
    ):
        super().__init__(spark, root, keys=list(keys), period=period, **metadata)
        self.keys = list(keys)
        self.period = period
        stored_details = self.versions.newest().details if self.exists() else {}
        self.buckets = stored_details.get("buckets") or int(
            spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
        )

    def upsert(
        self, rows: DataFrame, clear: DataFrame | None = None, **details: Any
    ) -> None:
        """Delete the stored rows whose key is in ``rows`` or ``clear``, then insert ``rows``."""
        if not self.exists():
            self.versions.commit(self.stage(rows, **details))
            return
        with scratch_scope():
            rows = materialize(rows)
            keys = rows.select(self.keys)
            if clear is not None:
                keys = materialize(keys.union(clear.select(self.keys)).distinct())
            if affected_partitions := self._partitions_of(keys, [self.period]):
                current_version = self.versions.newest()
                unchanged_rows = _filter_by_keys(
                    self.rows_in(current_version, affected_partitions),
                    keys,
                    "left_anti",
                )
                new_version = self.stage(unchanged_rows.unionByName(rows), **details)
                partition_versions = current_version.details["holders"].items()
                unaffected = {
                    name: version_name
                    for name, version_name in partition_versions
                    if name not in affected_partitions
                }
                self.versions.commit(
                    new_version, holders=unaffected | new_version.details["holders"]
                )

    def look_up(self, lookup_keys: DataFrame, periods: Sequence[str] = ()) -> DataFrame:
        """Return the rows that match a row of ``lookup_keys`` on all of its columns.

        Those columns must include the first key. If they don't determine the period, ``periods``
        must list SQL expressions over them for every period that could contain a match. All other
        partitions are pruned.
        """
        partitions = self._partitions_of(lookup_keys, periods or [self.period])
        return _filter_by_keys(
            self.rows_in(self.versions.newest(), partitions), lookup_keys, "left_semi"
        )

    def read_since(self, period: int) -> DataFrame:
        """Read the rows of ``period`` and all later periods."""
        version = self.versions.newest()
        partitions = {
            name
            for name in version.details["holders"]
            if int(name.split("_")[0]) >= period
        }
        return self.rows_in(version, partitions)

    def stage(self, rows: DataFrame, **details: Any) -> Version:
        version = super().stage(rows, buckets=self.buckets, **details)
        entries = SharedPath(self.spark, version.data).names()
        written_partitions = [
            name.removeprefix("part=") for name in entries if name.startswith("part=")
        ]
        version.details["holders"] = dict.fromkeys(written_partitions, version.name)
        return version

    def rows_in(
        self, version: Version, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table as of a version, optionally limited to the given partitions."""
        paths = [
            f"{replace(version, name=version_name).data}/part={name}"
            for name, version_name in version.details["holders"].items()
            if partitions is None or name in partitions
        ]
        schema = StructType.fromJson(version.details["schema"])
        return self.spark.read.schema(schema).parquet(*paths)

    def _write(self, rows: DataFrame, path: str) -> None:
        rows_with_partition = rows.withColumn("part", self._partition(self.period))
        rows_with_partition.hint("rebalance", "part").write.partitionBy("part").parquet(
            path
        )

    def _partition(self, period: str) -> Column:
        return expr(
            f"coalesce({period}, 0) || '_' || pmod(hash({self.keys[0]}), {self.buckets})"
        )

    def _partitions_of(self, rows: DataFrame, periods: Sequence[str]) -> set[str]:
        partition_names = rows.select(
            explode(array(*map(self._partition, periods))).alias("name")
        )
        return set(partition_names.agg(collect_set("name")).first()[0])


class PartitionedTable(StoredTable):
    """A table partitioned by an integer column, supporting per-partition overwrites."""

    def __init__(self, spark: SparkSession, root: str, column: str):
        super().__init__(spark, root, partition_column=column)
        self.column = column

    def replace_partitions(
        self, rows: DataFrame, values: Sequence[int | None], **details: Any
    ) -> None:
        """Overwrite the given partitions with their matching ``rows``, emptying any with none."""
        partition_rows = rows.where(self._is_one_of(values))
        version = self.stage(
            partition_rows, is_patch=self.exists(), partitions=list(values), **details
        )
        self.versions.commit(version)

    def read(self) -> DataFrame:
        versions = self._current_versions()
        version_dfs = []
        for index, version in enumerate(versions):
            overwritten_partitions = _partitions_of(versions[index + 1 :])
            if not (
                version.is_patch and _partitions_of([version]) <= overwritten_partitions
            ):
                version_dfs.append(
                    self.rows_in(version).where(
                        ~self._is_one_of(overwritten_partitions)
                    )
                )
        columns = StructType.fromJson(versions[-1].details["schema"]).names
        return reduce(DataFrame.unionByName, version_dfs).select(columns)

    def _write(self, rows: DataFrame, path: str) -> None:
        rows.write.partitionBy(self.column).parquet(path)

    def _is_one_of(self, values: Collection[int | None]) -> Column:
        is_listed = col(self.column).isin(
            [value for value in values if value is not None]
        )
        return when(isnull(self.column), None in values).otherwise(is_listed)


def open_table(spark: SparkSession, root: str) -> StoredTable:
    """Open the table under ``root``, inferring its type from the latest version's metadata."""
    details = Versions(spark, root).newest().details
    if "keys" in details:
        return KeyedTable(spark, root, details["keys"], details["period"])
    if "partition_column" in details:
        return PartitionedTable(spark, root, details["partition_column"])
    return StoredTable(spark, root)


def _filter_by_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Apply a null-safe semi or anti join. Spark can split skewed partitions on the stored side."""
    join_condition = " AND ".join(
        f"stored.{name} <=> wanted.{name}" for name in keys.columns
    )
    return rows.alias("stored").join(keys.alias("wanted"), expr(join_condition), how)


def _partitions_of(versions: list[Version]) -> set[int | None]:
    return {
        value for version in versions for value in version.details.get("partitions", ())
    }
