"""Declared source schemas and readers (Parquet, streams, JDBC)."""

from promoledger.sources.schemas import ID_COLUMNS, SCHEMAS, SOURCE_TABLES
from promoledger.sources.tables import (
    SchemaMismatch,
    Sources,
    load_table,
    snapshot_counts,
)

__all__ = [
    "ID_COLUMNS",
    "SCHEMAS",
    "SOURCE_TABLES",
    "SchemaMismatch",
    "Sources",
    "load_table",
    "snapshot_counts",
]
