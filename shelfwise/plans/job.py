"""The batch job: load the three inputs, answer both questions, write CSV.

``SalesReportJob(spark, inputs, output).run()`` reads the wide history, the
calendar and the prices by column name with declared types (extra columns
are ignored), checks that day N is in the calendar before anything is
written, and replaces two output folders with one sorted CSV file each:

``top_n_stores_by_revenue``    store_id, store_revenue, store_rank
``top_n_items_sold_by_store``  store_id, item_id, sum_n_days_item_sales, item_rank
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.calendar import calendar_day_week, cutoff_week
from shelfwise.plans.reports import N_DAYS, N_ITEMS, N_STORES, top_items_report, top_stores_report
from shelfwise.sources.csv import overwrite_csv_with_header, read_typed
from shelfwise.sources.tables import (
    CALENDAR,
    CALENDAR_COLUMNS,
    DAILY_UNITS,
    DAILY_UNITS_KEYS,
    PRICE_COLUMNS,
    PRICES,
)
from shelfwise.sources.workspace import work_dir

STORES_REPORT = "top_n_stores_by_revenue"
ITEMS_REPORT = "top_n_items_sold_by_store"

STORES_SCHEMA = "store_id string, store_revenue double, store_rank int"
ITEMS_SCHEMA = "store_id string, item_id string, sum_n_days_item_sales bigint, item_rank int"


@dataclass
class SalesReportJob:
    """Both reports for the first ``n_days`` days, written as CSV.

    ``inputs`` maps ``daily_units``, ``trade_calendar`` and ``sell_prices``
    to paths; ``fmt`` is their format (``csv`` or ``parquet``).
    """

    spark: SparkSession
    inputs: dict[str, str]
    output: str
    fmt: str = "parquet"
    n_days: int = N_DAYS
    n_stores: int = N_STORES
    n_items: int = N_ITEMS
    _loaded: dict = field(default_factory=dict, repr=False)

    def load(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        if not self._loaded:
            daily = read_typed(
                self.spark, self.inputs[DAILY_UNITS], DAILY_UNITS_KEYS, day_type="int", fmt=self.fmt
            )
            self._loaded = {
                DAILY_UNITS: daily,
                CALENDAR: read_typed(self.spark, self.inputs[CALENDAR], {
                    "wm_yr_wk": CALENDAR_COLUMNS["wm_yr_wk"], "d": CALENDAR_COLUMNS["d"]
                }, fmt=self.fmt),
                PRICES: read_typed(self.spark, self.inputs[PRICES], PRICE_COLUMNS, fmt=self.fmt),
            }
        return self._loaded[DAILY_UNITS], self._loaded[CALENDAR], self._loaded[PRICES]

    def run(self) -> None:
        daily, calendar, prices = self.load()
        # Fails naming the day before any output is touched.
        cutoff_week(calendar_day_week(calendar), self.n_days)
        stores = top_stores_report(daily, calendar, prices, self.n_days, self.n_stores)
        items = top_items_report(daily, self.n_days, self.n_items)
        overwrite_csv_with_header(
            stores, self.path(STORES_REPORT), sort_by=["store_id", "store_rank"]
        )
        overwrite_csv_with_header(
            items, self.path(ITEMS_REPORT), sort_by=["store_id", "item_rank", "item_id"]
        )

    def path(self, report: str) -> str:
        return f"{self.output.rstrip('/')}/{report}"

    def read_reports(self) -> DataFrame:
        """Both written reports in one table, column ``report`` naming the file."""
        reader = self.spark.read.options(header=True)
        stores = reader.schema(STORES_SCHEMA).csv(self.path(STORES_REPORT))
        items = reader.schema(ITEMS_SCHEMA).csv(self.path(ITEMS_REPORT))
        return stores.select(
            F.lit(STORES_REPORT).alias("report"),
            "store_id",
            F.lit(None).cast("string").alias("item_id"),
            "store_revenue",
            F.lit(None).cast("bigint").alias("sum_n_days_item_sales"),
            F.col("store_rank").alias("rank"),
        ).unionByName(
            items.select(
                F.lit(ITEMS_REPORT).alias("report"),
                "store_id",
                "item_id",
                F.lit(None).cast("double").alias("store_revenue"),
                "sum_n_days_item_sales",
                F.col("item_rank").alias("rank"),
            )
        )


def sales_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the batch job on the Parquet tables in ``folder``; return both reports."""
    base = folder.rstrip("/")
    inputs = {name: f"{base}/{name}.parquet" for name in (DAILY_UNITS, CALENDAR, PRICES)}
    job = SalesReportJob(spark, inputs, work_dir(spark, "sales_report"), fmt="parquet")
    job.run()
    return job.read_reports()


def typed_input_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the three inputs by name with declared types and write them as typed tables.

    ``RetailTables`` opens their folder, so every job can run on it.  Returns
    one row per table: where it was written, its rows and columns.
    """
    base = folder.rstrip("/")
    out = work_dir(spark, "typed_inputs")
    specs = [
        (DAILY_UNITS, DAILY_UNITS_KEYS, "int"),
        (CALENDAR, CALENDAR_COLUMNS, None),
        (PRICES, PRICE_COLUMNS, None),
    ]
    rows = []
    for name, declared, day_type in specs:
        df = read_typed(spark, f"{base}/{name}.parquet", declared, day_type=day_type, fmt="parquet")
        target = f"{out}/{name}.parquet"
        df.write.mode("overwrite").parquet(target)
        rows.append(
            spark.read.parquet(target)
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(
                F.lit(name).alias("table_name"),
                F.lit(target).alias("path"),
                "rows",
                F.lit(len(df.columns)).alias("columns"),
            )
        )
    result = rows[0]
    for r in rows[1:]:
        result = result.unionByName(r)
    return result

