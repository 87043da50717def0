"""Inputs: snapshot listings and decoded content, candidate discovery, snapshot choice,
and executor-side decoders for raw SQLite backups and sheet exports."""

from habitmart.sources.snapshots import (
    SnapshotTables,
    candidate_snapshots,
    discover_backups,
    discover_exports,
    latest_snapshot,
    read_snapshot_tables,
)

__all__ = [
    "SnapshotTables",
    "candidate_snapshots",
    "discover_backups",
    "discover_exports",
    "latest_snapshot",
    "read_snapshot_tables",
]
