"""Scans and sinks of event data."""

from cartlens.sources.csv_lines import ingest_event_lines, parse_event_lines, read_event_lines
from cartlens.sources.files import (
    read_csv_inferred,
    read_events,
    read_events_csv,
    read_raw_lines,
    read_report,
    read_table,
    write_events,
    write_report,
)

__all__ = [
    "ingest_event_lines",
    "parse_event_lines",
    "read_csv_inferred",
    "read_event_lines",
    "read_events",
    "read_events_csv",
    "read_raw_lines",
    "read_report",
    "read_table",
    "write_events",
    "write_report",
]
