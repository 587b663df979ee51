"""Intermediate tables kept in the session's shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfwise.sources.workspace import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared work folder and return the written table.

    Later reads start from the files, so a lost executor costs no recomputation
    of what led to them.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
