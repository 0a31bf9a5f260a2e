"""Register published table versions in the Spark catalog."""

import json
import logging
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from marginbook.files import SharedPath
from marginbook.sinks.versions import Version

log = logging.getLogger(__name__)


def point_table_at(spark: SparkSession, name: str, version: Version, home: str) -> None:
    """Point the catalog table ``schema.table`` at a `StoredTable` version, with all its columns.

    A compatible table is repointed in a single catalog update, so it is never missing. Any other
    table is recreated. If the schema doesn't exist, it is created under the ``home`` directory.
    """
    location = SharedPath(spark, version.data).uri()
    table_schema = StructType.fromJson(version.details["schema"])
    if spark.catalog.tableExists(name):
        if _is_compatible_table(spark, name, table_schema):
            spark.sql("ALTER TABLE IDENTIFIER(?) SET LOCATION ?", [name, location])
            return
        _release_table_name(spark, name)
    schema_name = name.rpartition(".")[0]
    schema_location = SharedPath(spark, f"{home}/{schema_name}.db").uri()
    spark.sql(
        "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(?) LOCATION ?",
        [schema_name, schema_location],
    )
    spark.catalog.createTable(
        name, path=location, source="parquet", schema=table_schema
    )


def _is_compatible_table(
    spark: SparkSession, name: str, expected_schema: StructType
) -> bool:
    """Check for an external, unpartitioned, unbucketed Parquet table with the expected schema."""
    metadata = json.loads(
        spark.sql("DESCRIBE EXTENDED IDENTIFIER(?) AS JSON", [name]).first()[0]
    )
    return (
        metadata["type"] == "EXTERNAL"
        and metadata.get("provider", "").lower() == "parquet"
        and not metadata.keys() & {"partition_columns", "num_buckets"}
        and spark.table(name).schema.simpleString() == expected_schema.simpleString()
    )


def _release_table_name(spark: SparkSession, name: str) -> None:
    """Drop a view or external table. Rename a managed table, as dropping it deletes its files."""
    match spark.catalog.getTable(name).tableType:
        case "VIEW":
            spark.sql("DROP VIEW IDENTIFIER(?)", [name])
        case "EXTERNAL":
            spark.sql("DROP TABLE IDENTIFIER(?)", [name])
        case _:
            backup_name = f"{name}_replaced_{uuid4().hex[:8]}"
            spark.sql(
                "ALTER TABLE IDENTIFIER(?) RENAME TO IDENTIFIER(?)", [name, backup_name]
            )
            log.warning("the former %s is kept as %s", name, backup_name)
