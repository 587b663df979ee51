"""Operators on the wide day-per-column history.

The wide table has one integer column per trading day.  Projections are
built in one ``select`` (never a ``withColumn`` loop) and the table is
narrowed before it is unpivoted, so the long form only carries what a
report needs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.days import day_columns

KEYS = ["item_id", "store_id"]
PAIR = ["store_id", "item_id"]
ATTRIBUTES = ["id", "item_id", "dept_id", "cat_id", "store_id", "state_id"]


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove the named columns; unknown names are ignored."""
    return df.drop(*columns)


def first_n_days(df: DataFrame, n: int, keys: Sequence[str] = KEYS) -> DataFrame:
    """Keep the key columns and days ``d_1`` .. ``d_n`` (taken from the schema)."""
    if n < 1:
        raise ValueError(f"the number of days must be at least 1, got {n}")
    return df.select(*keys, *day_columns(df, 1, n))


def unpivot_days(
    df: DataFrame,
    keys: Sequence[str] = KEYS,
    first: int = 1,
    last: int | None = None,
    value: str = "unit_sales",
    label: str | None = "day",
    number: str | None = None,
) -> DataFrame:
    """Wide to long: one row per input row and day ``d_first`` .. ``d_last``.

    Emits ``keys``, then the day (as label ``label``, number ``number`` or
    both) and the day's value as ``value``.  Zeros, negatives and nulls are
    kept.  ``posexplode`` of one array keeps the unpivot a single generator
    over the narrowed row, which stays fast at full width.
    """
    days = day_columns(df, first, last)
    exploded = df.select(
        *keys, F.posexplode(F.array(*[F.col(c) for c in days])).alias("_pos", value)
    )
    day_no = (F.col("_pos") + F.lit(first)).cast("int")
    out = [F.col(k) for k in keys]
    if label:
        out.append(F.concat(F.lit("d_"), day_no.cast("string")).alias(label))
    if number:
        out.append(day_no.alias(number))
    out.append(F.col(value))
    return exploded.select(*out)


def row_unit_totals(
    df: DataFrame,
    n: int,
    total: str = "sum_n_days_item_sales",
    keys: Sequence[str] = ("store_id", "item_id"),
) -> DataFrame:
    """Sum days ``d_1`` .. ``d_n`` within each row as a 64-bit total.

    A row-wise fold, not a group-by: rows are never merged and nothing is
    shuffled.  Negative days net off; one null day makes the total null.
    """
    days = day_columns(df, 1, n)
    folded = F.aggregate(
        F.array(*[F.col(c).cast("bigint") for c in days]),
        F.lit(0).cast("bigint"),
        lambda acc, x: acc + x,
    )
    return df.select(*keys, folded.alias(total))


def daily_units_by(
    df: DataFrame, keys: Sequence[str], first: int = 1, last: int | None = None, value: str = "units"
) -> DataFrame:
    """Units per group of many rows (a store, a state) and day number.

    Copies of a row count again.  Nulls are skipped; the sum is null only
    when every value of the day is null.  Every key gets every day, zeros
    included.  The sum is partially aggregated before the shuffle, so a
    large store does not land whole in one task.
    """
    long = unpivot_days(df, keys, first, last, value=value, label=None, number="day_no")
    return long.groupBy(*keys, "day_no").agg(F.sum(value).alias(value))


# Rows that are summed at once: their series take some tens of MB.
SUMMED_AT_ONCE = 1000


def _sums_of(keys: Sequence[str]):
    """The step of :func:`sum_series` in a task, built as a closure so it ships by value to workers."""
    keys, at_once = list(keys), SUMMED_AT_ONCE

    def table(names: list[tuple], sums: np.ndarray, known: np.ndarray, schema: pa.Schema) -> pa.RecordBatch:
        values = pa.array(sums.ravel(), mask=~known.ravel())
        series = pa.ListArray.from_arrays(pa.array(np.arange(len(names) + 1) * sums.shape[1], pa.int32()), values)
        return pa.RecordBatch.from_arrays([*[pa.array([n[i] for n in names], schema.field(k).type) for i, k in enumerate(keys)], series], [*keys, "series"])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last group, which may go on in the next rows
        for batch in batches:
            for start in range(0, batch.num_rows, at_once):
                rows = batch.slice(start, at_once)
                values = rows.column("series").flatten()
                units = values.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64).reshape(rows.num_rows, -1)
                known = values.is_valid().to_numpy(zero_copy_only=False).reshape(units.shape)
                names = list(zip(*[rows.column(k).to_pylist() for k in keys])) if keys else [()] * rows.num_rows
                if held:
                    names, units, known = [*held[0], *names], np.concatenate([held[1], units]), np.concatenate([held[2], known])
                groups: dict[tuple, int] = {}
                group = np.array([groups.setdefault(n, len(groups)) for n in names])
                if len(groups) < len(names):
                    order = np.argsort(group, kind="stable")
                    starts = np.searchsorted(group[order], np.arange(len(groups)))
                    units, known = np.add.reduceat(units[order], starts), np.logical_or.reduceat(known[order], starts)
                names = list(groups)
                held = names[-1:], units[-1:].copy(), known[-1:].copy()
                if len(names) > 1:
                    yield table(names[:-1], units[:-1], known[:-1], batch.schema)
        if held:
            yield table(*held, batch.schema)

    return summed


def sum_series(
    rows: DataFrame, keys: Sequence[str], few: bool = False, then: Callable | None = None, found: str = "series array<bigint>"
) -> DataFrame:
    """Sum the arrays ``series`` of ``rows`` day by day: one row per ``keys``, nulls skipped (null if all are null).

    Whole series are shuffled and added up as they stream in, so days never
    become rows and a group of any size takes little memory.  With ``few``
    groups, each task adds up what it has before the shuffle.  ``then`` takes the
    Arrow batches of sums in the same task and returns ``keys`` with the columns
    ``found``, so that long series need not leave it.
    """
    rows = rows.select(*keys, "series")
    names = [f"`{k}` {rows.schema[k].dataType.simpleString()}" for k in keys]
    summed = _sums_of(keys)
    if few:
        rows = rows.mapInArrow(summed, ", ".join([*names, "series array<bigint>"]))
    dealt = rows.repartition(*keys).sortWithinPartitions(*keys) if keys else rows.repartition(1)
    return dealt.mapInArrow((lambda batches: then(summed(batches))) if then else summed, ", ".join([*names, found]))


def _trailing_sums_of(days: int):
    """The step of :func:`with_trailing_sums` in a task, built as a closure so it ships by value to workers."""
    at_once = SUMMED_AT_ONCE

    def trailing(values: np.ndarray) -> np.ndarray:
        total = np.cumsum(values, axis=1, dtype=np.int64)
        before = np.zeros_like(total)
        before[:, days:] = total[:, :-days]
        return total - before

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, at_once):
                rows = batch.slice(start, at_once)
                values = rows.column("series").flatten()
                units = values.fill_null(0).to_numpy(zero_copy_only=False).reshape(rows.num_rows, -1)
                known = values.is_valid().to_numpy(zero_copy_only=False).reshape(units.shape)
                sums = pa.array(trailing(units).ravel(), mask=trailing(known).ravel() == 0)
                ends = pa.array(np.arange(rows.num_rows + 1) * units.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.ListArray.from_arrays(ends, sums)], [*rows.schema.names, "trailing"])

    return added


def with_trailing_sums(rows: DataFrame, days: int) -> DataFrame:
    """Add ``trailing`` to rows with an array ``series``: for each day, the sum over the ``days`` that end there.

    Nulls are skipped; a sum is null if all its values are.
    """
    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema], "trailing array<bigint>"])
    return rows.mapInArrow(_trailing_sums_of(days), schema)


def packed_days(df: DataFrame, keys: Sequence[str], first: int = 1, last: int | None = None) -> DataFrame:
    """``keys`` and the days ``d_first`` .. ``d_last`` of each wide row as an array ``series``."""
    return df.select(*keys, F.array(*day_columns(df, first, last)).alias("series"))


def pair_daily_units(df: DataFrame, first: int = 1, last: int | None = None, value: str = "units") -> DataFrame:
    """Units per item, store and day number, with the rules of :func:`daily_units_by`.

    An item has about one row in a store: whole series are summed, and
    only the result has a row for each day.
    """
    long = sum_series(packed_days(df, PAIR, first, last), PAIR).select(*PAIR, F.posexplode("series").alias("pos", value))
    return long.select(*PAIR, (F.col("pos") + F.lit(first)).cast("int").alias("day_no"), value)
