"""Whole runs from raw files to stored tables: injury integration and a new installation."""

from __future__ import annotations

import datetime
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadlens.functions.scoring import c
from squadlens.plans.ingest import (event_parts, ingest_season_stats_frame, injury_integration_report_frame,
                                    match_reports, parse_reports, split_season_stats)
from squadlens.plans.injuries import AS_OF, injury_summary_frame, refresh_risk_dashboard, upsert_summary
from squadlens.session import scratch_path, stored
from squadlens.sources import tables as T
from squadlens.sources.files import stack_extracts, write_partitioned


def load_events(reports: DataFrame, players: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Parse reports of all seasons, match them and write the events to ``path``, in place of
    any stored there before. Returns the parsed reports and the events as written."""
    parsed = stored(parse_reports(reports, season=None), "parsed-reports")
    write_partitioned(match_reports(parsed, players, event_parts(parsed, players)), path, "season")
    return parsed, players.sparkSession.read.parquet(path)


def integrate_injury_extracts(spark: SparkSession, extracts: Mapping[str, str], data_dir: str, out_dir: str | None = None,
                              as_of: str = AS_OF, now: datetime.datetime | None = None) -> DataFrame:
    """From raw injury extracts to refreshed player summaries in one run.

    ``extracts`` maps each league to the Parquet extract of its reports; columns may differ.
    The matched events replace the stored ones, summaries are computed from the events as
    written and upserted into the stored summaries of ``data_dir``. Events, a new snapshot of
    the summaries and a report lie under ``out_dir``. Returns the snapshot as read back.
    """
    base = (out_dir or scratch_path(spark, "injury-integration")).rstrip("/")
    players = T.load(spark, data_dir, T.PLAYERS)
    reports = stack_extracts([spark.read.parquet(path) for path in extracts.values()],
                             [{"league": league} for league in extracts])
    parsed, events = load_events(reports, players, f"{base}/{T.EVENTS}")
    snapshot = f"{base}/{T.SUMMARY}"
    upsert_summary(T.load(spark, data_dir, T.SUMMARY), injury_summary_frame(events, as_of), now) \
        .write.mode("errorifexists").parquet(snapshot)
    summary = spark.read.parquet(snapshot)
    injury_integration_report_frame(parsed, players, events, summary).write.mode("overwrite").json(f"{base}/report")
    return summary


def season_dashboard(spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of: str = AS_OF) -> DataFrame:
    """The player risk dashboard from the raw statistics and injury reports alone.

    Stores players, performance, events and summaries under ``out_dir``, as a new
    installation does, and builds the dashboard from these tables.
    """
    base = out_dir or scratch_path(spark, "season")
    stats = stored(ingest_season_stats_frame(T.load(spark, data_dir, T.STAT_EXTRACT)), "season-stats")
    for name, table in zip((T.PLAYERS, T.PERFORMANCE), split_season_stats(stats)):
        table.write.mode("overwrite").parquet(T.table_path(base, name))
    _, events = load_events(T.load(spark, data_dir, T.INJURY_REPORTS), T.load(spark, base, T.PLAYERS),
                            T.table_path(base, T.EVENTS))
    stamp = F.current_timestamp()
    injury_summary_frame(events, as_of).withColumns({"created_at": stamp, "updated_at": stamp}) \
        .write.mode("overwrite").parquet(T.table_path(base, T.SUMMARY))
    dashboard = refresh_risk_dashboard(spark, base, as_of=as_of)
    return dashboard.select("player_name", *[x for x in dashboard.columns if x not in ("player_name", "performance_id")]) \
        .withColumns({x: c(x).cast("long") for x in ("minutes_played", "games_played")})
