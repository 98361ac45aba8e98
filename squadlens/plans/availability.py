"""Weekly squad availability from injury absences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squadlens.functions.scoring import c
from squadlens.operators.ranking import join_null_safe
from squadlens.plans.injuries import AS_OF
from squadlens.sources import tables as T


def absences(events: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Each player's absences as intervals that do not overlap: ``first_day``, ``last_day``.

    An absence lasts to the return date or, without one, for ``days_out`` days; always one
    day at least, and not beyond ``as_of``. Absences of a player that start on the same day
    are merged first, so the ordered window sees at most one row per player and day.
    """
    start = c("injury_date")
    end = F.coalesce(c("return_date"), F.date_add(start, c("days_out") - 1), start)
    starts = T.season_events(events, as_of).groupBy("player_id", start.alias("first_day")) \
        .agg(F.max(F.least(F.greatest(end, start), F.lit(as_of).cast("date"))).alias("last_day"))
    by_day = Window.partitionBy("player_id").orderBy("first_day")
    covered = F.max("last_day").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    parts = starts.withColumn("__new", (covered.isNull() | (c("first_day") > covered)).cast("int")) \
        .withColumn("__part", F.sum("__new").over(by_day))
    return parts.groupBy("player_id", "__part").agg(
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")).drop("__part")


def _week(day: F.Column) -> F.Column:
    return F.trunc(day, "week")


def weekly_availability_frame(players: DataFrame, events: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Per team and week with an absence: players out, days lost, new injuries and the share
    of the squad's days without injury."""
    squads = players.select("player_id", "team").distinct()
    sizes = squads.groupBy("team").agg(F.count_distinct("player_id").alias("squad_size"))
    weeks = absences(events, as_of).withColumn("week_start", F.explode(F.sequence(
        _week(c("first_day")), c("last_day"), F.expr("interval 7 days"))))
    days = F.datediff(F.least(c("last_day"), F.date_add("week_start", 6)), F.greatest(c("first_day"), c("week_start"))) + 1
    out = weeks.groupBy("player_id", "week_start").agg(F.sum(days).alias("days"))
    new = T.season_events(events, as_of).select("player_id", "injury_date", "injury_category").distinct() \
        .groupBy("player_id", _week(c("injury_date")).alias("week_start")).agg(F.count(F.lit(1)).alias("new"))
    weekly = out.join(new, ["player_id", "week_start"], "left").join(squads, "player_id") \
        .groupBy("team", "week_start").agg(
            F.count(F.lit(1)).alias("players_out"), F.sum("days").alias("days_lost"),
            F.coalesce(F.sum("new"), F.lit(0)).alias("new_injuries"))
    return join_null_safe(weekly, sizes, ["team"]).select(
        "team", "week_start", "squad_size", "players_out", "days_lost", "new_injuries",
        (1 - c("days_lost") / (7 * c("squad_size"))).alias("availability"))


def weekly_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team and week: players out injured, days lost, new injuries and availability."""
    return weekly_availability_frame(T.load(spark, data_dir, T.PLAYERS), T.load(spark, data_dir, T.EVENTS))
