"""Queries whose result SQL cannot state exactly: brute force and bounds."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.operators.feed import current_records
from shelfwise.plans import analysis, feed
from shelfwise.plans.feed import FeedMerger
from shelfwise.sources.tables import RetailTables
from shelfwise.streaming.feed_stream import FEED_SCHEMA, FeedStreamJob, store_day_units
from tests.helpers import data_folder

# Small demand series made up for the test, with nulls, returns and gaps.
SERIES = [
    [0, 0, 3, 0, 0, 0, 1, None, 0, 0, 2, -1, 0, 0, 0, 5],
    [0, 0, 0, 0],
    [None, 4, 4, 0, 0, 0, 0, 0, 0],
    [1, 0, 0, -2, 0, 0, 0, 1, 0],
]


def py_croston(ys, alpha):
    z = p = q = None
    for y in ys:
        y = y or 0
        if z is None:
            if y > 0:
                z, p, q = float(y), 1.0, 0
            continue
        q += 1
        if y > 0:
            z += alpha * (y - z)
            p += alpha * (q - p)
            q = 0
    return None if z is None else (z, p)


def py_ses(ys, alpha):
    level, first = 0.0, None
    for n, y in enumerate(ys, start=1):
        y = y or 0
        if first is None:
            if y > 0:
                first, level = n, float(y)
        else:
            level = alpha * y + (1 - alpha) * level
    return first, level


def py_zero_runs(ys):
    first = next((i for i, y in enumerate(ys, 1) if y is not None and y > 0), None)
    if first is None:
        return None
    runs, start, length = [], None, 0
    for n, y in enumerate(ys, 1):
        if n > first and y == 0:
            if length == 0:
                start = n
            length += 1
        else:
            if length:
                runs.append((start, length))
            length = 0
    if length:
        runs.append((start, length))
    return first, runs


def test_kmeans_is_a_fixed_point(spark):
    folder = data_folder("sf0.001")
    out = analysis.kmeans_demand_profiles(spark, folder)
    t = RetailTables(spark, folder)
    prof = analysis.weekday_profiles(t.daily_units, t.calendar).join(out, ["store_id", "item_id"]).toPandas()
    pts = np.stack(prof["profile"].to_numpy())
    labels = prof["cluster"].to_numpy()
    assert sorted(set(labels)) == list(range(8))
    centers = np.stack([pts[labels == k].mean(axis=0) for k in range(8)])
    d = ((pts[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(pts)), labels]
    assert (own <= d.min(axis=1) + 1e-9).all()


def test_feed_merge_resumes_between_batches(spark, tmp_path):
    feed_df = RetailTables(spark, data_folder("sf0.001")).feed
    expected = sorted(map(tuple, current_records(feed_df, with_versions=False).collect()))
    sources = [r[0] for r in feed_df.groupBy("source").agg(F.min("received_at").alias("t")).orderBy("t").collect()]
    half = F.col("source").isin(sources[: len(sources) // 2])
    merger = FeedMerger(spark, str(tmp_path / "table"))
    merger.merge(feed_df.where(half))
    assert merger.pending(feed_df).where(half).count() == 0 and merger.pending(feed_df).count() == feed_df.where(~half).count()
    # Another process goes on where the first stopped.
    assert sorted(map(tuple, FeedMerger(spark, str(tmp_path / "table")).run(feed_df).collect())) == expected
    # Nothing is pending now, and merging a batch again changes nothing.
    assert merger.pending(feed_df).count() == 0
    merger.merge(feed_df.where(F.col("source") == sources[0]))
    assert sorted(map(tuple, merger.current().collect())) == expected


def test_stopped_feed_merge_keeps_the_groups_it_committed(spark, tmp_path, monkeypatch):
    # Made-up records: one batch a month, the last without a name.
    rows = [(n, "a", "AZ_1", f"d_{n}", n, dt.datetime(2021, n, 3), f"file {n}" if n < 5 else None) for n in range(1, 6)]
    feed, merge, merged = spark.createDataFrame(rows[::-1], FEED_SCHEMA), FeedMerger.merge, []

    def stop_at_the_third(self, group):
        if len(merged) == 2:
            raise InterruptedError
        merged.append(group.count())
        merge(self, group)

    monkeypatch.setattr(FeedMerger, "merge", stop_at_the_third)
    with pytest.raises(InterruptedError):
        FeedMerger(spark, str(tmp_path / "table")).run(feed)
    monkeypatch.undo()
    merger = FeedMerger(spark, str(tmp_path / "table"))
    assert {r.record_id for r in merger.current().collect()} == {1, 2}
    assert {r.record_id for r in merger.pending(feed).collect()} == {3, 4, 5}
    assert {r.record_id for r in merger.run(feed).collect()} == {1, 2, 3, 4, 5} and merger.pending(feed).count() == 0


def test_feed_merge_picks_batches_without_moving_records(spark, tmp_path, monkeypatch, capsys):
    # Made-up records: one batch a month.
    rows = [(n, "a", "AZ_1", f"d_{n}", n, dt.datetime(2021, n, 3), f"file {n}") for n in range(1, 4)]
    spark.createDataFrame(rows, FEED_SCHEMA).write.parquet(str(tmp_path / "feed"))
    monkeypatch.setattr(FeedMerger, "merge", lambda self, group: group.explain("simple"))
    # Tables that are too large to be broadcast unasked.
    monkeypatch.setattr(FeedMerger, "current", lambda self: None)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        FeedMerger(spark, str(tmp_path / "table")).run(spark.read.parquet(str(tmp_path / "feed")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plans = capsys.readouterr().out
    assert plans.count("== Physical Plan ==") == 3 and "SortMergeJoin" not in plans


def test_streamed_view_resumes_after_some_files(spark, tmp_path):
    # Made-up records: a correction, an older record that comes late, a redelivery and a null.
    at = lambda hour: dt.datetime(2021, 5, 2, hour)
    files = [
        [(1, "a", " az_1", "d_1", 5, at(1), "f"), (2, "b", "AZ_1", "d_1", 2, at(2), "f")],
        [(3, "a", "AZ_1", "d_1", 0, at(3), "g"), (1, "a", " az_1", "d_1", 5, at(1), "g")],
        [(4, "b", "AZ_1", "d_1", 9, at(1), "h"), (5, "c", "AZ_1", "d_2", None, at(4), "h")],
    ]
    source, job = str(tmp_path / "feed"), None
    expected = [{"d_1": (7, 2)}, {"d_1": (2, 1)}, {"d_1": (2, 1), "d_2": (None, 0)}]
    for rows, wanted in zip(files, expected):
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        job = FeedStreamJob(spark, source, str(tmp_path / "job"))
        view = job.maintain("units", ["store_id", "d"], store_day_units, files_per_batch=1)
        assert {r.d: (r.units, r["items"]) for r in view.collect()} == wanted


def test_micro_batch_reads_only_the_buckets_it_touches(spark, tmp_path):
    # Made-up records of one store on many days.
    at = lambda hour: dt.datetime(2021, 5, 2, hour)
    source, folder = str(tmp_path / "feed"), tmp_path / "job"
    first = [(i, "a", "AZ_1", f"d_{i}", i, at(1), "f") for i in range(40)]
    spark.createDataFrame(first, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    job = FeedStreamJob(spark, source, str(folder))
    job.maintain("units", ["store_id", "d"], store_day_units)
    buckets = {p.name for p in (folder / "units_records/0").glob("bucket=*")}
    spark.createDataFrame([(99, "a", "AZ_1", "d_7", 70, at(5), "g"), (98, "b", "AZ_1", "d_7", 5, at(5), "g")], FEED_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    touched = spark.range(1).selectExpr("'bucket=' || pmod(xxhash64('AZ_1', 'd_7'), 64)").first()[0]
    for other in buckets - {touched}:  # a batch that read these would fail
        for part in (folder / "units_records/0" / other).glob("part-*"):
            part.write_bytes(b"no longer a table: made unreadable for the test")
    found = {r.d: (r.units, r["items"]) for r in job.maintain("units", ["store_id", "d"], store_day_units).collect()}
    assert found == {f"d_{i}": (i, int(i > 0)) for i in range(40)} | {"d_7": (75, 2)}
    assert {p.name for p in (folder / "units_records/1").glob("bucket=*")} == {touched} and len(buckets) > 20


def test_stream_state_lies_on_disk(spark, tmp_path):
    folder = data_folder("sf0.001")
    FeedStreamJob(spark, f"{folder}/unit_sales_feed.parquet", str(tmp_path / "ingest")).ingest()
    # RocksDB writes its snapshots as archives or change logs.
    assert any(p.suffix in (".zip", ".changelog") for p in (tmp_path / "ingest/_checkpoints/records/state").rglob("*"))


def test_stream_ingest_survives_restart(spark, tmp_path):
    folder = data_folder("sf0.001")
    job = FeedStreamJob(spark, f"{folder}/unit_sales_feed.parquet", str(tmp_path / "ingest"))
    first = sorted(map(tuple, job.ingest().collect()))
    # Starting again with the same folder resumes from the checkpoint: no doubles.
    second = sorted(map(tuple, job.ingest().collect()))
    assert first == second
    assert len({r[0] for r in first}) == len(first)
