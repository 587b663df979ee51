"""The four retail tables and their declared columns.

``daily_units``     wide history: one row per item stocked in a store, one
                    integer column per trading day ``d_1`` .. ``d_N``.
``trade_calendar``  one row per trading day: label ``d``, date, week code
                    ``wm_yr_wk`` (1YYWW), weekday, events and benefit days.
``sell_prices``     weekly shelf price per store, item and week.
``unit_sales_feed`` long-form daily sales records for the days after the
                    wide history, as delivered (with redeliveries and
                    corrections).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DAILY_UNITS = "daily_units"
CALENDAR = "trade_calendar"
PRICES = "sell_prices"
FEED = "unit_sales_feed"

# Declared types of the named columns; day columns d_N are int.
DAILY_UNITS_KEYS = {
    "id": "string",
    "item_id": "string",
    "dept_id": "string",
    "cat_id": "string",
    "store_id": "string",
    "state_id": "string",
}
CALENDAR_COLUMNS = {
    "date": "date",
    "wm_yr_wk": "int",
    "weekday": "string",
    "wday": "int",
    "month": "int",
    "year": "int",
    "d": "string",
    "event_name_1": "string",
    "event_type_1": "string",
    "event_name_2": "string",
    "event_type_2": "string",
    "snap_AZ": "int",
    "snap_CO": "int",
    "snap_NM": "int",
    "snap_UT": "int",
    "snap_NE": "int",
}
PRICE_COLUMNS = {
    "store_id": "string",
    "item_id": "string",
    "wm_yr_wk": "int",
    "sell_price": "double",
}
FEED_COLUMNS = {
    "record_id": "bigint",
    "item_id": "string",
    "store_id": "string",
    "d": "string",
    "unit_sales": "int",
    "received_at": "timestamp_ntz",
    "source": "string",
}

# The five states of the chain, in the order reports list them.
STATES = ["AZ", "CO", "NM", "UT", "NE"]


@dataclass
class RetailTables:
    """Lazy handles on the retail tables stored as Parquet in one folder."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @cached_property
    def daily_units(self) -> DataFrame:
        return self.read(DAILY_UNITS)

    @cached_property
    def calendar(self) -> DataFrame:
        return self.read(CALENDAR)

    @cached_property
    def prices(self) -> DataFrame:
        return self.read(PRICES)

    @cached_property
    def feed(self) -> DataFrame:
        return self.read(FEED)


def tables(spark: SparkSession, folder: str) -> RetailTables:
    return RetailTables(spark, folder)


def typed(df: DataFrame, declared: dict[str, str], day_type: str | None = None) -> DataFrame:
    """Select and cast columns by name; extra columns are dropped.

    With ``day_type``, every ``d_N`` column is kept and cast to it, in day
    order.  A declared column that is missing raises ``ValueError``.
    """
    from shelfwise.functions.days import _numbered

    missing = [c for c in declared if c not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    cols = [F.col(c).cast(t).alias(c) for c, t in declared.items()]
    if day_type is not None:
        cols += [F.col(name).cast(day_type).alias(name) for _, name in _numbered(df.columns)]
    return df.select(*cols)
