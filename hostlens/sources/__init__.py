"""Sources (typed raw tables) and sinks (whole-table replacement)."""

from hostlens.sources.store import TableStore, default_store_root
from hostlens.sources.tables import CLICK_COUNTERS, SCHEMAS, SchemaMismatch, Sources, read_table

__all__ = [
    "CLICK_COUNTERS",
    "SCHEMAS",
    "SchemaMismatch",
    "Sources",
    "TableStore",
    "default_store_root",
    "read_table",
]
