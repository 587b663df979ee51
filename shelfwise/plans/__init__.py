"""Jobs: each public function takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the retail tables as Parquet (``daily_units.parquet``,
``trade_calendar.parquet``, ``sell_prices.parquet``,
``unit_sales_feed.parquet``).  The pipelines themselves are functions of
DataFrames in the same modules, so they run on any source.
"""
