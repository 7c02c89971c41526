"""Readers with declared schemas."""

from tidings.sources.store import (
    MessageStore,
    SchemaMismatch,
    read_table,
    scan_ledger,
    scan_messages,
    scan_run_steps,
    table_path,
)
from tidings.sources.runlog import output_lines, scan_run_output

__all__ = [
    "MessageStore", "SchemaMismatch", "read_table", "scan_ledger", "scan_messages",
    "scan_run_steps", "table_path", "output_lines", "scan_run_output",
]
