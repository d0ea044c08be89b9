"""Sources and sinks: declared schemas, checked readers, Parquet/CSV/text writers."""

from rxreach.sources.readers import (
    Lookups,
    SchemaMismatchError,
    TableLayout,
    check_schema,
    read_lookups,
    read_raw_claims,
)
from rxreach.sources.schemas import RAW_CLAIMS_SCHEMA
from rxreach.sources.sinks import write_csv, write_parquet, write_text_report
from rxreach.sources.storage import checkpoint_root, new_work_dir

__all__ = [
    "Lookups",
    "RAW_CLAIMS_SCHEMA",
    "SchemaMismatchError",
    "TableLayout",
    "check_schema",
    "checkpoint_root",
    "new_work_dir",
    "read_lookups",
    "read_raw_claims",
    "write_csv",
    "write_parquet",
    "write_text_report",
]
