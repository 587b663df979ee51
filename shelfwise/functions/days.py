"""Day labels of the wide history.

Every trading day is a column ``d_N`` of the wide table and a label ``d_N``
in the calendar.  Labels sort wrongly as text (``d_10`` < ``d_2``), so code
here always works on the number ``N``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY_PREFIX = "d_"
_DAY_RE = re.compile(r"^d_([1-9][0-9]*)$")


def day_label(n: int) -> str:
    """Label of trading day ``n`` (``d_n``)."""
    return f"{DAY_PREFIX}{n}"


def _numbered(columns: list[str]) -> list[tuple[int, str]]:
    found = []
    for name in columns:
        m = _DAY_RE.match(name)
        if m:
            found.append((int(m.group(1)), name))
    return sorted(found)


def day_columns(df: DataFrame, first: int = 1, last: int | None = None) -> list[str]:
    """Names of the day columns ``d_first`` .. ``d_last`` of a wide table.

    Days are taken from the real schema.  ``last`` defaults to the highest
    day present.  Every day of the range must exist; a missing one raises a
    ``ValueError`` naming it, so a report never silently covers fewer days.
    """
    numbered = _numbered(df.columns)
    if not numbered:
        raise ValueError("the table has no day columns named d_N")
    if last is None:
        last = numbered[-1][0]
    if first < 1 or last < first:
        raise ValueError(f"invalid day range d_{first}..d_{last}")
    present = {n for n, _ in numbered}
    for n in range(first, last + 1):
        if n not in present:
            raise ValueError(f"day column {day_label(n)} is missing")
    return [day_label(n) for n in range(first, last + 1)]


def day_number(label: Column) -> Column:
    """Day number of a canonical ``d_N`` label, null for anything else."""
    digits = F.regexp_extract(label, r"^d_([1-9][0-9]*)$", 1)
    return F.when(digits != "", digits.cast("int"))
