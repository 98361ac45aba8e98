"""How long players stay free of a new injury after they return."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squadlens.functions.scoring import c
from squadlens.plans.injuries import AS_OF
from squadlens.sources import tables as T

HORIZONS = (60, 90, 120, 180)


def injury_episodes(events: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Each player's absences, with those that overlap or follow on the next day as one episode:
    ``first_day``, ``last_day`` and the ``injury_category`` it began with.

    An absence lasts to the return date or, without one, for ``days_out`` days; always one day
    at least. Absences that start on the same day are merged first, so the ordered window sees
    at most one row per player and day, however often an injury was loaded.
    """
    start = c("injury_date")
    end = F.coalesce(c("return_date"), F.date_add(start, c("days_out") - 1), start)
    days = T.season_events(events, as_of).groupBy("player_id", start.alias("first_day")) \
        .agg(F.max(F.greatest(end, start)).alias("last_day"), F.min("injury_category").alias("injury_category"))
    by_day = Window.partitionBy("player_id").orderBy("first_day")
    covered = F.max("last_day").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    begins = covered.isNull() | (c("first_day") > F.date_add(covered, 1))
    return days.withColumn("__new", begins.cast("int")).withColumn("__episode", F.sum("__new").over(by_day)) \
        .groupBy("player_id", "__episode").agg(
            F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"),
            F.min_by("injury_category", "first_day").alias("injury_category")).drop("__episode")


def reinjury_outlook_frame(events: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Kaplan-Meier estimate of staying free of a new injury, per category and horizon.

    Episodes over before ``as_of`` are followed to the player's next episode or, without one,
    to ``as_of``. A null category stands for all of them. Without any followed episode the
    result is empty.
    """
    following = Window.partitionBy("player_id").orderBy("first_day")
    followed = injury_episodes(events, as_of).select(
        "injury_category", "last_day", F.lead("first_day").over(following).alias("next_day"),
        F.lead("injury_category").over(following).alias("next_category")) \
        .where(c("last_day") < F.lit(as_of).cast("date"))
    # Later days than the last horizon only count as "still free", so a category has few rows.
    beyond = max(HORIZONS) + 1
    day = F.least(F.datediff(F.coalesce("next_day", F.lit(as_of).cast("date")), "last_day"), F.lit(beyond))
    again = c("next_day").isNotNull()
    per_day = followed.groupBy("injury_category", day.alias("day")).agg(
        F.count(F.lit(1)).alias("episodes"), F.count_if(again).alias("new"),
        F.count_if(again & (c("injury_category") == c("next_category"))).alias("same"))
    scopes = F.array_distinct(F.array("injury_category", F.lit(None).cast("string")))
    per_day = per_day.withColumn("injury_category", F.explode(scopes)).groupBy("injury_category", "day") \
        .agg(*[F.sum(x).alias(x) for x in ("episodes", "new", "same")])
    still = F.sum("episodes").over(Window.partitionBy("injury_category").orderBy(F.desc("day")))
    reached = c("day") <= c("days")
    return per_day.withColumn("free", 1 - c("new") / still) \
        .withColumn("days", F.explode(F.array(*map(F.lit, HORIZONS)))) \
        .groupBy("injury_category", "days").agg(
            F.sum("episodes").alias("episodes"),
            F.sum(F.when(reached, c("new")).otherwise(0)).alias("reinjured"),
            F.sum(F.when(reached, c("same")).otherwise(0)).alias("recurred"),
            F.product(F.when(reached, c("free")).otherwise(1.0)).alias("injury_free"))


def reinjury_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely players stay free of a new injury in the weeks after their return."""
    return reinjury_outlook_frame(T.load(spark, data_dir, T.EVENTS))
