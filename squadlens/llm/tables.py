"""Loading the text tables, and expressions that several operators use."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The stored table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_of(column: str = "text") -> Column:
    """The text, with a missing text read as an empty one."""
    return F.coalesce(F.col(column), F.lit(""))


def crc32_of_id(column: str = "doc_id") -> Column:
    """CRC-32 of the document id written as text; splits documents into stable folds."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary"))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it, also
    inside lambdas."""
    return F.get(F.transform(F.array(value), use), F.lit(0))
