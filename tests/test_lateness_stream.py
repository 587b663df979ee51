"""Day totals of the feed stream: what is in time counts, whatever the batches."""

import datetime as dt

import pytest

from shelfwise.streaming.feed_stream import stream_watermarked_day_totals


@pytest.mark.parametrize("files", [1, 8])
def test_day_totals_do_not_depend_on_the_batches(spark, tmp_path, files):
    day = dt.date(2021, 5, 1)
    at = lambda hours: dt.datetime(2021, 5, 2) + dt.timedelta(hours=hours)
    calendar = [(f"d_{i}", day + dt.timedelta(days=i - 1)) for i in range(1, 9)]
    spark.createDataFrame(calendar, "d string, date date").write.parquet(f"{tmp_path}/trade_calendar.parquet")
    # The records are made up: six in time, of which one corrects another, then one too late, and a later day.
    feed = [(i, f"item{i}", "AZ_1", "d_1", 10, at(8 * i), "a") for i in range(5)]
    feed += [(5, "item0", "AZ_1", "d_1", 3, at(47), "b"), (6, "item9", "AZ_1", "d_1", 500, at(49), "b"), (7, "item1", "AZ_1", "d_8", 1, at(170), "c")]
    schema = "record_id long, item_id string, store_id string, d string, unit_sales int, received_at timestamp_ntz, source string"
    for k in range(files):
        spark.createDataFrame(feed[k::files], schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/unit_sales_feed.parquet")
    found = {r.d: (r.records, r.units) for r in stream_watermarked_day_totals(spark, str(tmp_path)).collect()}
    assert found["d_1"] == (5, 43)
