"""Output sinks: versioned Parquet tables, the catalog and the cluster's shared directory."""

from marginbook.sinks.catalog import point_table_at
from marginbook.sinks.tables import (
    KeyedTable,
    PartitionedTable,
    StoredTable,
    open_table,
)
from marginbook.sinks.versions import Version, Versions
from marginbook.sinks.workspace import (
    lasting_folder,
    materialize,
    output_folder,
    scratch_scope,
)

__all__ = [
    "KeyedTable",
    "PartitionedTable",
    "StoredTable",
    "Version",
    "Versions",
    "lasting_folder",
    "materialize",
    "open_table",
    "output_folder",
    "point_table_at",
    "scratch_scope",
]
