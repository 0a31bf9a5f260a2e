"""Test helpers for building small source tables and comparing results."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from marginbook import crosscheck, sources
from marginbook.sinks.versions import Version, Versions
from marginbook.sources.schemas import DECIMAL, SourceTable

Row = dict[str, Any]

TABLES = {
    table.name: table
    for table in vars(sources).values()
    if isinstance(table, SourceTable)
}
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Lower the AQE thresholds so that a partition of a few kilobytes counts as skewed.
TINY_PARTITIONS = NO_BROADCASTS | {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
}


def plan_row(article: str | None, day: date | str | None, **columns: Any) -> Row:
    """Build a plan row. A date is formatted and sets the year and month; a string is used as is."""
    if isinstance(day, date):
        date_columns = {
            "date_text": f"{day:%d.%m.%Y}",
            "plan_year": day.year,
            "plan_month": day.month,
        }
        return {"article": article} | date_columns | columns
    return {"article": article, "date_text": day} | columns


def change_row(
    change_id: int, minute: float, op: str, row: Row, **overrides: Any
) -> Row:
    """Build a change log row, changed and logged ``minute`` minutes after 2025-10-20 00:00."""
    ts = datetime(2025, 10, 20) + timedelta(minutes=minute)
    return (
        {"change_id": change_id, "changed_at": ts, "logged_at": ts, "op": op}
        | row
        | overrides
    )


def date_range(start: date, num_days: int) -> list[date]:
    return [start + timedelta(days=offset) for offset in range(num_days)]


def make_arrow_table(
    table: SourceTable, rows: Iterable[Row], zoned: bool = False
) -> pa.Table:
    """Build an Arrow table with the source schema. Missing values are null; timestamps are UTC."""
    decimal_cols = {field.name for field in table.fields if field.type == DECIMAL}
    typed_rows = [
        row
        | {
            name: Decimal(str(row[name]))
            for name in decimal_cols
            if row.get(name) is not None
        }
        for row in rows
    ]
    return pa.Table.from_pylist(
        typed_rows, to_arrow_schema(table.schema, timestamp_utc=zoned)
    )


def make_source_df(
    spark: SparkSession, table: SourceTable, rows: Iterable[Row]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows, zoned=True))


def make_plan_df(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    return make_source_df(spark, sources.SALES_PLAN, rows)


def make_directory_df(
    spark: SparkSession, *entries: tuple[str | None, str | None]
) -> DataFrame:
    rows = [{"article": article, "subject": subject} for article, subject in entries]
    return make_source_df(spark, sources.PRODUCT_DIRECTORY, rows)


def write_tables(data_dir: Path, **rows_by_table: Iterable[Row]) -> str:
    """Write every source table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, table in TABLES.items():
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def collect_rows(result: DataFrame | pa.Table) -> list[Row]:
    """Collect a result as dictionaries, with timezone-naive UTC timestamps."""
    return _strip_timezones(result).to_pylist()


def collect_values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as sorted tuples, nulls last."""
    return sorted(
        (tuple(row.values()) for row in collect_rows(df.select(*columns))),
        key=_sort_key,
    )


def collect_by_key(df: DataFrame, *keys: str) -> dict[Any, Row]:
    """Collect rows into a dictionary by key, asserting that the key is unique."""
    rows = collect_rows(df)
    by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[k] for k in keys): row
        for row in rows
    }
    assert len(by_key) == len(rows), f"{keys} is no key"
    return by_key


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL against the source tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def query(data_dir: str, sql: str) -> list[tuple]:
    """Run a query that may depend on the library's CTEs and return its rows as tuples."""
    columns = run_sql(crosscheck.with_dependency_ctes(sql), data_dir).columns
    return list(zip(*(column.to_pylist() for column in columns)))


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    """Run the named reference query against the source tables in ``data_dir``."""
    return run_sql(crosscheck.load_query(name), data_dir)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point error."""
    actual = _strip_timezones(actual)
    expected = _strip_timezones(expected)
    assert actual.schema.names == expected.schema.names, actual.schema.names
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        mismatches = {
            name: (row[name], expected_row[name])
            for name in row
            if not _values_match(row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {row}"


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan once ``df`` has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def override_settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def crash_at_commit(root_suffix: str, after: bool = False) -> Iterator[None]:
    """Inject and expect a failure just before (or ``after``) a commit to the matching table."""
    original_commit = Versions.commit

    def failing_commit(versions: Versions, version: Version, **kwargs: Any) -> None:
        should_fail = version.root.endswith(root_suffix)
        if after or not should_fail:
            original_commit(versions, version, **kwargs)
        if should_fail:
            raise InterruptedError("stopped by the test")

    with (
        patch.object(Versions, "commit", failing_commit),
        pytest.raises(
            (InterruptedError, StreamingQueryException), match="stopped by the test"
        ),
    ):
        yield


def _strip_timezones(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.schema.names, types)))


def _sorted_rows(table: pa.Table) -> list[Row]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    names = [field.name for field in sort_fields]
    return sorted(
        table.to_pylist(), key=lambda row: _sort_key([row[name] for name in names])
    )


def _sort_key(values: Iterable) -> list[tuple]:
    return [
        (value is None, float(f"{value:.7g}") if isinstance(value, float) else value)
        for value in values
    ]


def _values_match(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected
