"""Attach the values of a one-row result (a global aggregate) to every row of a table.

The one-row frame becomes a single scalar subquery holding a struct: Spark runs it
once, before the main query, and inlines the value, so no join is planned and nothing
is shuffled. A frame with more than one row fails the query instead of silently
multiplying rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_scalars(df: DataFrame, one_row: DataFrame, prefix: str = "") -> DataFrame:
    """``df`` with every column of the single-row ``one_row`` added (optionally prefixed)."""
    value = one_row.select(F.struct(*one_row.columns).alias("__v")).scalar()
    fields = {f"{prefix}{name}": value.getField(name) for name in one_row.columns}
    return df.withColumns(fields)
