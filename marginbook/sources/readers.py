"""Batch and streaming readers that conform source tables to their declared schemas."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_format
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from marginbook.files import SharedPath
from marginbook.sources.schemas import TIMESTAMP, TEXT, Field, SourceTable

# Limits the micro-batch size when a stream starts with a large backlog.
FILES_PER_BATCH = 1000


class SourceSchemaError(ValueError):
    """Raised when a declared column is missing from a source or has an incompatible type."""


def read_table(spark: SparkSession, data_dir: str, table: SourceTable) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` (a file or directory) with its declared schema."""
    path = _table_path(data_dir, table)
    return conform(
        spark.read.schema(_resolve_read_schema(spark, path, table)).parquet(path), table
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: SourceTable,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Like `read_table`, but stream both existing and newly arriving files.

    New files must use the same column names as the initial files, or the declared names if the
    directory is empty when the stream starts.
    """
    path = _table_path(data_dir, table)
    try:
        schema = _resolve_read_schema(spark, path, table)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        schema = table.schema
    if not SharedPath(spark, path).is_folder():
        # The file source only accepts directories and globs, so match a single file with a glob.
        path = f"{data_dir}/{{{table.name}.parquet}}"
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return conform(reader.parquet(path), table)


def table_bytes(spark: SparkSession, data_dir: str, *tables: SourceTable) -> int:
    """Return the total size of the tables' files in bytes, without opening them."""
    return sum(
        SharedPath(spark, _table_path(data_dir, table)).size() for table in tables
    )


def conform(rows: DataFrame, table: SourceTable) -> DataFrame:
    """Conform a DataFrame to the table's declared column names, types and order.

    Columns are matched by name or by spreadsheet header. Undeclared columns are dropped.
    """
    resolved = _resolve_columns(rows.schema, table)
    if [(f.name, f.dataType) for f in rows.schema] == [f[:2] for f in table.fields]:
        return rows
    return rows.select(
        [_cast_to_declared_type(resolved[f], f, table) for f in table.fields]
    )


def _table_path(data_dir: str, table: SourceTable) -> str:
    return f"{data_dir}/{table.name}.parquet"


def _resolve_columns(
    schema: StructType, table: SourceTable
) -> dict[Field, StructField]:
    by_name = {column.name: column for column in schema}
    resolved = {
        field: by_name.get(field.name, by_name.get(field.title))
        for field in table.fields
    }
    missing = [field.name for field, column in resolved.items() if column is None]
    if missing:
        raise SourceSchemaError(f"{table.name} lacks the columns: {', '.join(missing)}")
    return resolved


def _resolve_read_schema(
    spark: SparkSession, path: str, table: SourceTable
) -> StructType:
    """Build a read schema for the declared columns, using the names found in the files.

    The file schema is checked first because the Parquet reader fills missing columns with nulls.
    TIMESTAMP_NTZ columns are read as UTC, whereas a cast would apply the session time zone.
    """
    schema = StructType()
    for column in _resolve_columns(spark.read.parquet(path).schema, table).values():
        is_ntz = isinstance(column.dataType, TimestampNTZType)
        schema.add(column.name, TIMESTAMP if is_ntz else column.dataType)
    return schema


def _cast_to_declared_type(
    source_field: StructField, field: Field, table: SourceTable
) -> Column:
    column = col(f"`{source_field.name}`")
    dtype = source_field.dataType
    if isinstance(dtype, DateType) and field.type == TEXT:
        column = date_format(column, "dd.MM.yyyy")
    elif isinstance(dtype, FractionalType) and field.type == TEXT:
        # Avoid scientific notation: 1.2E7 would be parsed as 1.27 once the "E" is stripped.
        column = column.cast("decimal(38,4)")
    elif isinstance(dtype, FractionalType) and isinstance(field.type, IntegralType):
        column = F.round(column)
    elif not _is_safe_cast(dtype, field.type):
        raise SourceSchemaError(
            f"{table.name}.{field.name} is {dtype.simpleString()}, not {field.type.simpleString()}"
        )
    return column.cast(field.type).alias(field.name)


def _is_safe_cast(source: DataType, target: DataType) -> bool:
    if source == target or isinstance(source, NullType):
        return True
    return isinstance(source, NumericType) and isinstance(
        target, (NumericType, StringType)
    )
