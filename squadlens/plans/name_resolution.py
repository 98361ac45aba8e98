"""Likely players behind injury reports whose name matches nobody."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadlens.functions.injury_text import title_name_key
from squadlens.functions.scoring import c
from squadlens.operators.similar_text import similar_pairs
from squadlens.session import stored
from squadlens.sources import tables as T


def _plain(key: F.Column) -> F.Column:
    return F.trim(F.regexp_replace(F.lower(key), r"\s+", " "))


def resolve_names_frame(reports: DataFrame, players: DataFrame, distance: int = 2) -> DataFrame:
    """The players nearest to each unmatched name key, at most ``distance`` edits away.

    All players at the smallest distance are returned, namesakes included; a key without
    any keeps one row. Case and spacing do not count as edits.
    """
    known = players.select("player_id", "player_name", title_name_key(c("player_name")).alias("key")) \
        .withColumn("player_text", _plain(c("key")))
    unmatched = reports.groupBy(title_name_key(c("player_name")).alias("unmatched_name")) \
        .agg(F.count(F.lit(1)).alias("reports")) \
        .join(known.select(c("key").alias("unmatched_name")).distinct(), "unmatched_name", "left_anti") \
        .withColumn("text", _plain(c("unmatched_name")))
    unmatched = stored(unmatched, "unmatched-names")
    pairs = similar_pairs(unmatched, known, "text", "player_text", distance)
    nearest = pairs.groupBy("text").agg(F.min("distance").alias("distance"))
    found = stored(pairs.join(nearest, ["text", "distance"]).join(known, "player_text")
                   .select("text", "player_id", "player_name", "distance"), "nearest-names")
    counts = found.groupBy("text").agg(F.count(F.lit(1)).alias("candidates"))
    return unmatched.join(found, "text", "left").join(counts, "text", "left").select(
        "unmatched_name", "reports", "player_id", "player_name", "distance",
        F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"))


def resolve_injury_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the likely player for every injury report name that matches nobody."""
    return resolve_names_frame(T.load(spark, data_dir, T.INJURY_REPORTS), T.load(spark, data_dir, T.PLAYERS))
