"""Reading the snapshot tables."""

from creditlens.sources.tables import TABLE_KEYS, read_table, snapshot, snapshots

__all__ = ["TABLE_KEYS", "read_table", "snapshot", "snapshots"]
