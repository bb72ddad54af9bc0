"""Sources and sinks: text line files, Parquet tables and shared scratch folders."""
from nearcopy.sources.tables import read_table, spread
from nearcopy.sources.workspace import checkpoint_dir, new_folder

__all__ = [
    "checkpoint_dir",
    "new_folder",
    "read_table",
    "spread",
]
