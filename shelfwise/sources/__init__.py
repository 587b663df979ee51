"""Reading and writing the retail tables."""

from shelfwise.sources.csv import (
    overwrite_csv_with_header,
    read_csv_with_header,
    read_typed,
)
from shelfwise.sources.tables import (
    CALENDAR,
    DAILY_UNITS,
    FEED,
    PRICES,
    RetailTables,
)
from shelfwise.sources.workspace import work_dir

__all__ = [
    "CALENDAR",
    "DAILY_UNITS",
    "FEED",
    "PRICES",
    "RetailTables",
    "overwrite_csv_with_header",
    "read_csv_with_header",
    "read_typed",
    "work_dir",
]
