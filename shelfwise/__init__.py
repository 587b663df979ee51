"""shelfwise: retail sales analytics on Spark DataFrames.

The library turns a wide day-per-column unit history, a trading calendar,
weekly shelf prices and a long-form daily sales feed into reports: top
stores by revenue, best sellers per store, price histories, demand series
and forecasts, and streaming views of the feed.

Operators are plain functions from DataFrame to DataFrame (the table being
transformed comes first, so they chain with ``DataFrame.transform``).  Jobs
in :mod:`shelfwise.plans` take ``(spark, folder)`` and read the tables from
that folder.
"""

__version__ = "0.1.0"
