"""Readers and writers for the source tables and the wide consumption export."""

from meterflow.sources.tables import read_table
from meterflow.sources.consumption import (
    conflict_flagged,
    day_columns,
    distinct_consumers,
    read_consumption,
    read_wide_csv,
    write_wide_csv,
)
from meterflow.sources.telemetry import distinct_readings, read_readings, read_readings_json

__all__ = [
    "read_table",
    "conflict_flagged",
    "day_columns",
    "distinct_consumers",
    "read_consumption",
    "read_wide_csv",
    "write_wide_csv",
    "distinct_readings",
    "read_readings",
    "read_readings_json",
]
