"""Season-by-season test of injury forecasts, and the forecast of the coming season.

Everything known about a player in a season comes from events before its 1 August, in
training rows too, so a forecast never sees what it is to foretell.
"""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadlens.functions.scoring import c
from squadlens.plans.evaluation import auc_by_group_frame
from squadlens.plans.injuries import AS_OF, injury_summary_frame
from squadlens.session import scratch_path, stored
from squadlens.sources import tables as T

FIRST_SEASON, TESTED, COMING = 2020, (2021, 2022, 2023), 2024
HISTORY = ["total_injuries", "total_days_injured", "injury_prone_score", "injury_frequency", "muscle_injuries",
           "knee_injuries", "ankle_injuries", "back_injuries", "avg_recovery_days"]
INPUTS = [*HISTORY, "days_since_injury", "age"]
NEVER_INJURED, USUAL_AGE = 3650, 25


def season_name(start: int) -> str:
    return f"{start % 100:02d}/{(start + 1) % 100:02d}"


def season_rows(players: DataFrame, events: DataFrame, start: int) -> DataFrame:
    """Every player at the start of a season, with what was known then (``INPUTS``) and
    whether an injury followed in the season (``actual``)."""
    first, last = datetime.date(start, 8, 1), datetime.date(start + 1, 7, 31)
    history = injury_summary_frame(events, as_of=str(first - datetime.timedelta(days=1)))
    injured = events.where(c("injury_date").between(F.lit(first), F.lit(last))).select("player_id").distinct()
    rows = players.select("player_id", "year_born").join(history, "player_id", "left") \
        .join(injured.withColumn("actual", F.lit(1)), "player_id", "left")
    since = F.coalesce(F.datediff(F.lit(first), c("last_injury_date")), F.lit(NEVER_INJURED))
    return rows.select("player_id", F.lit(season_name(start)).alias("season"), F.coalesce("actual", F.lit(0)).alias("actual"),
                       *[F.coalesce(c(x).cast("double"), F.lit(0.0)).alias(x) for x in HISTORY],
                       since.cast("double").alias("days_since_injury"),
                       F.coalesce(start - c("year_born"), F.lit(USUAL_AGE)).cast("double").alias("age"))


def fit_forecast(rows: DataFrame) -> PipelineModel:
    """A logistic model of ``actual``."""
    return Pipeline(stages=[VectorAssembler(inputCols=INPUTS, outputCol="inputs"),
                            LogisticRegression(featuresCol="inputs", labelCol="actual", regParam=0.01)]).fit(rows)


def forecast(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with the ``probability`` of an injury in their season."""
    return model.transform(rows).select(
        *rows.columns, F.round(vector_to_array("probability")[1], 9).alias("injury_probability"))


def forecast_backtest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How well each season's injuries are forecast from earlier seasons only.

    Compares a model trained on all seasons before the tested one with the injury proneness
    at its start. Also stores each player's probability for the coming season
    (``forecast``) and its model (``model``) under ``out_dir``. Without players there is
    nothing to learn from, and the result is empty.
    """
    base = (out_dir or scratch_path(spark, "forecast")).rstrip("/")
    players = T.load(spark, data_dir, T.PLAYERS)
    events = T.season_events(T.load(spark, data_dir, T.EVENTS), AS_OF)
    rows = stored(reduce(DataFrame.unionByName, [season_rows(players, events, s) for s in range(FIRST_SEASON, COMING + 1)]),
                  "player-seasons")
    # Names of seasons sort by time within a century.
    before = lambda season: rows.where(c("season") < season)
    scored = []
    if rows.head(1):
        for start in TESTED:
            season = season_name(start)
            scored.append(forecast(fit_forecast(before(season)), rows.where(c("season") == season)))
        coming = season_name(COMING)
        model = fit_forecast(before(coming))
        model.write().overwrite().save(f"{base}/model")
        forecast(model, rows.where(c("season") == coming)).select("player_id", "season", "injury_probability") \
            .write.mode("overwrite").parquet(f"{base}/forecast")
    else:
        scored.append(rows.withColumn("injury_probability", F.lit(0.0)))
    scored = stored(reduce(DataFrame.unionByName, scored), "forecasts")

    aucs = auc_by_group_frame(scored.select("season", "actual", F.inline(F.array(
        F.struct(F.lit("baseline_auc").alias("name"), c("injury_prone_score").alias("score")),
        F.struct(F.lit("model_auc").alias("name"), c("injury_probability").alias("score"))))), ["season", "name"]) \
        .groupBy("season").pivot("name", ["baseline_auc", "model_auc"]).agg(F.first("auc"))
    sizes = rows.groupBy("season").agg(F.count(F.lit(1)).alias("players"), F.sum("actual").cast("long").alias("injured"))
    # Every season has all players once, so the seasons before a tested one are as many rows each.
    seasons = F.substring("season", 1, 2).cast("int") - FIRST_SEASON % 100
    return sizes.join(aucs, "season").select("season", "players", "injured", (c("players") * seasons).alias("train_rows"),
                                             "baseline_auc", "model_auc")
