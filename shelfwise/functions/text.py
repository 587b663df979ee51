"""Text normalisation for feed keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalise_store(store: Column) -> Column:
    """Store code as booked: leading and trailing spaces removed, upper case."""
    return F.upper(F.trim(store))
