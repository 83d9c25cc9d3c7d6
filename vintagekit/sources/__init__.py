"""Sources and sinks: the raw lake, landed pages and published tables."""

from vintagekit.sources.lake import (
    Lake,
    read_landed_pages,
    read_locations,
    read_lookups,
    read_measures,
    scan_snapshots,
)

__all__ = [
    "Lake",
    "read_landed_pages",
    "read_locations",
    "read_lookups",
    "read_measures",
    "scan_snapshots",
]
