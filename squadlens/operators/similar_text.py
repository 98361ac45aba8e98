"""Pairs of short texts within a small edit distance, found without comparing all pairs.

Two texts that differ by at most ``k`` insertions, deletions and replacements become equal
when at most ``k`` letters are deleted from each. So each text is indexed by the hashes of
everything that up to ``k`` deletions leave of it, texts that share a hash meet in an
equi-join, and only those are compared letter by letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _without_one(text: Column) -> Column:
    """The text without its first, second, ... letter."""
    return F.when(F.length(text) > 0, F.transform(
        F.sequence(F.lit(1), F.length(text)),
        lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))) \
        .otherwise(F.array().cast("array<string>"))


def deletion_variants(text: Column, deletions: int) -> Column:
    """The distinct texts that at most ``deletions`` deleted letters leave; a text of n
    letters has about n ** deletions / deletions! of them."""
    every = last = F.array(text)
    for _ in range(deletions):
        last = F.array_distinct(F.flatten(F.transform(last, _without_one)))
        every = F.array_union(every, last)
    return every


def similar_pairs(left: DataFrame, right: DataFrame, left_text: str, right_text: str, distance: int = 2) -> DataFrame:
    """All pairs of a distinct ``left_text`` and a distinct ``right_text`` whose edit distance
    is at most ``distance``, with that ``distance``. Missing texts pair with nothing."""
    def index(rows: DataFrame, text: str) -> DataFrame:
        return rows.select(text).where(F.col(text).isNotNull()).distinct() \
            .select(text, F.explode(F.transform(deletion_variants(F.col(text), distance), lambda v: F.xxhash64(v))).alias("__variant"))

    met = index(left, left_text).join(index(right, right_text), "__variant").select(left_text, right_text).distinct()
    return met.withColumn("distance", F.levenshtein(left_text, right_text)).where(F.col("distance") <= distance)
