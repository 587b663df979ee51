"""CSV in and out.

The raw inputs of the batch job are CSV files with a header.  CSV schemas
are positional in Spark, so a partial schema silently reads the wrong
columns; :func:`read_typed` therefore reads every field as text and casts by
header name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources.tables import typed


def read_csv_with_header(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or folder with names from the header and inferred types."""
    return spark.read.csv(path, header=True, inferSchema=True)


def read_typed(
    spark: SparkSession,
    path: str,
    declared: dict[str, str],
    day_type: str | None = None,
    fmt: str = "csv",
) -> DataFrame:
    """Read a table by header name with declared types; extras are ignored.

    CSV is read without inference (every field as text) and then cast, so a
    value such as ``007`` or an all-empty day column cannot change a type.
    """
    if fmt == "csv":
        raw = spark.read.csv(path, header=True, inferSchema=False)
    else:
        raw = spark.read.format(fmt).load(path)
    return typed(raw, declared, day_type)


def overwrite_csv_with_header(df: DataFrame, path: str, sort_by: list[str] | None = None) -> None:
    """Replace ``path`` with one CSV part file that has a header.

    The result is brought into one partition by a shuffle (so the upstream
    work keeps its parallelism) and, if asked, sorted within it.
    """
    one = df.repartition(1)
    if sort_by:
        one = one.sortWithinPartitions(*sort_by)
    # Text keeps its outer spaces.
    one.write.csv(path, mode="overwrite", header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
