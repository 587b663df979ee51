"""How the filters of a cleaning pipeline interact: what each removes in every order, and its fair share of all removals.

Documents are counted by the set of filters they fail.  These counts define the
removal game: a coalition of filters is worth the documents that it removes.
Its Hart-Mas-Colell potential gives every filter's Shapley value, and differences
between coalitions give every step of every order, so the documents are read once
whatever the number of orders.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def removed_by(counts: list[int]) -> list[int]:
    """For every set of filters (a bit each), how many documents fail one of them at least.

    ``counts[m]`` is the number of documents that fail exactly the filters in ``m``.
    """
    within = list(counts)  # becomes the documents whose failed filters all lie in the set
    for bit in range(len(counts).bit_length() - 1):
        for m in range(len(counts)):
            if m >> bit & 1:
                within[m] += within[m ^ 1 << bit]
    return [within[-1] - within[len(counts) - 1 - m] for m in range(len(counts))]


def potentials(worth: list[int]) -> list[int]:
    """The Hart-Mas-Colell potential of every coalition, times n! for n players, which makes it whole.

    The potential of a coalition is its worth plus the potentials without each
    member in turn, divided by its size; that of no players is 0.
    """
    n = len(worth).bit_length() - 1
    found = [0] * len(worth)
    for m in range(1, len(worth)):
        without = sum(found[m ^ 1 << i] for i in range(n) if m >> i & 1)
        found[m] = (factorial(n) * worth[m] + without) // m.bit_count()
    return found


def orders_of(names: str, counts: list[int], good: list[int], toxic: list[int]) -> Iterator[tuple]:
    """``(order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley)`` of every step of every order."""
    everything, (worth, good_worth, toxic_worth) = len(counts) - 1, map(removed_by, (counts, good, toxic))
    potential = potentials(worth)
    for order in permutations(range(len(names))):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            removed = worth[after] - worth[before]
            yield ("".join(names[k] for k in order), step, sum(counts) - worth[after], removed, worth[1 << i] - removed, counts[1 << i],
                   good_worth[after] - good_worth[before], toxic_worth[after] - toxic_worth[before], potential[everything] - potential[everything ^ 1 << i])
            before = after


def audit(docs: DataFrame, failures: dict[str, Column], part: Column, good: Column, toxic: Column) -> DataFrame:
    """One row for each part of ``docs``, order of the filters and step in it, with document counts.

    ``failures`` gives each filter a name of one letter and the condition under which
    a document fails it.  ``shapley`` is the number of documents that the filter
    removes, summed over all orders.  A condition that is null counts as false, a
    null part as the empty string.  No rows in ``docs`` give no parts.  Six filters have
    4,320 rows for a part, and each further one multiplies them, so keep to a few.
    """
    names, n_sets = "".join(failures), 1 << len(failures)
    failed = sum((F.when(condition, 1 << i).otherwise(0) for i, condition in enumerate(failures.values())), F.lit(0))
    per_set = docs.select(F.coalesce(part.cast("string"), F.lit("")).alias("part"), failed.alias("failed"), good.alias("good"), toxic.alias("toxic")).groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    # At most one row for each set of filters.
    per_part = per_set.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("sets"))

    def ordered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, sets in zip(batch["part"], batch["sets"]):
                counts = {key: [0] * n_sets for key in ("n", "good", "toxic")}
                for row in sets:
                    for key, column in counts.items():
                        column[row["failed"]] = row[key]
                rows = [(name, *row) for row in orders_of(names, *counts.values())]
                yield pd.DataFrame(rows, columns=["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"])

    return per_part.mapInPandas(ordered, "part string, filter_order string, step int, kept long, removed long, redundant long, "
                                         "unique_fails long, good_lost long, toxic_lost long, shapley long")


def with_repeats_marked(docs: DataFrame, id_col: str, digest_col: str) -> DataFrame:
    """Add ``repeated``: whether a row of a smaller id has the same digest of its text.

    Rows without an id come after all others; among themselves none repeats
    another.  Rows meet the first holder of their text by digest and id, so
    frequent texts make no large group.  A column named ``repeated`` is replaced.
    """
    first = docs.groupBy(F.col(digest_col).alias("_digest")).agg(F.min(id_col).alias("_first")).withColumn("_holds", F.lit(True))
    same = F.col(digest_col).eqNullSafe(F.col("_digest")) & F.col(id_col).eqNullSafe(F.col("_first"))
    return docs.drop("repeated").join(first, same, "left").withColumn("repeated", F.col("_holds").isNull()).drop("_digest", "_first", "_holds")


def quality_conditions(text: Column) -> dict[str, Column]:
    """Failure conditions of four text filters: short, repetitive, many capitals, and signs of code or markup."""
    own = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.regexp_count(text, F.lit("[A-Z]"))
    return {"A": F.size(own) < 200, "B": 100 * F.size(F.array_distinct(own)) < 50 * F.size(own),
            "C": 100 * capitals > 3 * F.length(text), "D": text.rlike(r"[#$%&*|]")}


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of five filters over the documents of each language: four on the text, and one on exact repeats."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", "lang", F.sha2(text, 256).alias("digest"), F.struct(*[c.alias(name) for name, c in quality_conditions(text).items()]).alias("fails"))
    labels = spark.read.parquet(f"{folder}/labels.parquet").groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    labelled = with_repeats_marked(docs, "doc_id", "digest").join(labels, "doc_id", "left")
    failures = {name: F.col("fails")[name] for name in "ABCD"} | {"E": F.col("repeated")}
    return audit(labelled, failures, F.col("lang"), F.col("quality") == 1, F.col("toxic") == 1)
