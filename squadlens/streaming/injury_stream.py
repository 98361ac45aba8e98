"""Continuous ingestion of injury reports.

Extract files land in a folder over time. A Structured Streaming query reads them
(oldest first, a bounded number of files per micro-batch) and, for every micro-batch,
parses, classifies and matches the reports exactly as the batch ingestion does and
appends the resulting injury events to the stored event table, partitioned by season.

Repeats are never double counted, whichever batch they arrive in:

* within a micro-batch, rows equal in all report columns are dropped;
* across micro-batches and restarts, an event whose id is already in the stored table
  is skipped. Event ids are a hash of the report's columns and the matched player, so
  a repeated report has the id of its first copy. The stored table itself is the
  de-duplication state: no unbounded streaming state is kept.

The streaming checkpoint records which files each micro-batch consumed, so a stopped
query resumes after the last committed batch. A batch that failed half-way is replayed,
and the id check keeps its already-written events from being added twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as TY
from pyspark.sql.streaming import StreamingQuery

from squadlens.plans.ingest import (EVENT_COLUMNS, REPORT_COLUMNS, TARGET_SEASON, event_parts, match_reports,
                                    parse_reports)
from squadlens.session import stored
from squadlens.sources.files import write_partitioned

REPORT_SCHEMA = TY.StructType([
    TY.StructField("player_name", TY.StringType()), TY.StructField("season_injured", TY.StringType()),
    TY.StructField("injury", TY.StringType()), TY.StructField("injured_since", TY.StringType()),
    TY.StructField("injured_until", TY.StringType()), TY.StructField("duration", TY.StringType()),
    TY.StructField("league", TY.StringType()), TY.StructField("extract_date", TY.DateType())])


EVENT_SCHEMA = ("injury_id bigint, player_id bigint, player_name string, injury_date date, return_date date, "
                "days_out int, injury_type string, injury_category string, severity string, league string, "
                "team string, season string")


def read_events(spark: SparkSession, events_path: str) -> DataFrame:
    """The stored events (an empty table when nothing has been appended yet)."""
    return spark.read.schema(EVENT_SCHEMA).parquet(events_path).select(*EVENT_COLUMNS)


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def new_events(batch: DataFrame, players: DataFrame, events_path: str, season: str = TARGET_SEASON) -> DataFrame:
    """Parse and match one micro-batch; the events not stored yet.

    Reports, players and stored ids are merged between the tasks. Broadcasts would pass
    through the driver again in every batch.
    """
    spark = batch.sparkSession
    reports = batch.dropDuplicates(REPORT_COLUMNS)
    parsed = stored(parse_reports(reports, season), "parsed-reports")
    parts = event_parts(parsed, players)
    events = match_reports(parsed, players, parts).select(*EVENT_COLUMNS)
    if _path_exists(spark, events_path):
        # Events of a batch all fall in one season, which is one partition of the table.
        known = read_events(spark, events_path).filter(F.col("season") == season).select("injury_id")
        events, known = (x.repartition(parts, "injury_id") for x in (events, known))
        events = events.join(known.hint("merge"), "injury_id", "left_anti")
    return events


def append_new_events(batch: DataFrame, players: DataFrame, events_path: str,
                      season: str = TARGET_SEASON) -> None:
    """Append the events of one micro-batch that are not stored yet."""
    write_partitioned(new_events(batch, players, events_path, season), events_path, "season", "append")


def start_injury_stream(spark: SparkSession, landing_dir: str, players: DataFrame, events_path: str,
                        checkpoint_path: str, season: str = TARGET_SEASON, files_per_batch: int = 1,
                        available_now: bool = True) -> StreamingQuery:
    """Start the ingestion query over ``landing_dir``.

    ``available_now`` processes every file present and stops (a scheduled catch-up
    run); otherwise the query keeps running and picks up new files as they land.
    """
    stream = spark.readStream.schema(REPORT_SCHEMA).option("maxFilesPerTrigger", files_per_batch) \
        .parquet(landing_dir)

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        append_new_events(batch, players, events_path, season)

    writer = stream.writeStream.foreachBatch(run_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_landed_reports(spark: SparkSession, landing_dir: str, players: DataFrame, events_path: str,
                          checkpoint_path: str, season: str = TARGET_SEASON, files_per_batch: int = 1
                          ) -> DataFrame:
    """Run the stream over everything landed so far, wait for it, and return the stored events."""
    query = start_injury_stream(spark, landing_dir, players, events_path, checkpoint_path, season,
                                files_per_batch, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"injury stream failed: {query.exception()}")
    return read_events(spark, events_path)
