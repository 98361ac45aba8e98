"""Stored tables: names, declared schemas and loaders.

Every stored table is one Parquet dataset ``<data_dir>/<name>.parquet``. Loaders return
lazy DataFrames, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PLAYERS = "squad_players"
PERFORMANCE = "squad_performance"
EVENTS = "injury_events"
SUMMARY = "injury_summary_store"
SCORES = "model_scores"
STAT_EXTRACT = "stat_extract"
INJURY_REPORTS = "injury_reports"

# The 94 stored performance statistics with their declared types, in stored order.
# Names and precisions are the stored table's column contract.
PERFORMANCE_STATS = [
    ("minutes_played", "int"), ("games_played", "int"), ("games_started", "int"),
    ("carries", "decimal(6,2)"), ("total_carry_distance", "decimal(6,2)"),
    ("progressive_carry_distance", "decimal(8,2)"), ("progressive_carries", "decimal(6,2)"),
    ("carries_into_18", "decimal(6,2)"), ("dispossessed_carries", "decimal(6,2)"),
    ("missed_carries", "decimal(6,2)"), ("aerial_duels_won", "decimal(6,2)"),
    ("aerial_duels_lost", "decimal(6,2)"), ("aerial_duels_won_percentage", "decimal(5,2)"),
    ("passes_completed", "decimal(8,2)"), ("passes_attempted", "decimal(8,2)"),
    ("pass_completion_percentage", "decimal(5,2)"), ("total_passes_distance", "decimal(10,2)"),
    ("progressive_pass_distance", "decimal(10,2)"), ("progressive_passes_count", "decimal(6,2)"),
    ("progressive_pass_received", "decimal(6,2)"), ("short_passes_completed", "decimal(8,2)"),
    ("short_passes_attempted", "decimal(8,2)"), ("short_pass_completion_percentage", "decimal(5,2)"),
    ("medium_passes_completed", "decimal(8,2)"), ("medium_passes_attempted", "decimal(8,2)"),
    ("medium_pass_completion_percentage", "decimal(5,2)"), ("long_passes_completed", "decimal(8,2)"),
    ("long_passes_attempted", "decimal(8,2)"), ("long_pass_completion_percentage", "decimal(5,2)"),
    ("shots", "decimal(6,2)"), ("shots_on_target", "decimal(6,2)"),
    ("shots_on_target_percentage", "decimal(5,2)"), ("goals", "decimal(6,2)"),
    ("goals_per_shot", "decimal(5,3)"), ("goals_per_shot_on_target", "decimal(5,3)"),
    ("assists", "decimal(6,2)"), ("assisted_shots", "decimal(6,2)"),
    ("completed_passes_into_18", "decimal(6,2)"), ("completed_crosses_into_18", "decimal(6,2)"),
    ("live_ball_passes", "decimal(8,2)"), ("dead_ball_passes", "decimal(6,2)"),
    ("passes_attempted_from_free_kicks", "decimal(6,2)"), ("passes_offside", "decimal(6,2)"),
    ("crosses", "decimal(6,2)"), ("offsides", "decimal(6,2)"),
    ("passes_blocked_by_opponent", "decimal(6,2)"), ("shot_creating_actions", "decimal(6,2)"),
    ("shot_creating_actions_from_live_ball", "decimal(6,2)"),
    ("shot_creating_actions_from_dead_ball", "decimal(6,2)"),
    ("successful_dribbles_leading_to_shot", "decimal(6,2)"),
    ("shots_leading_to_another_shot", "decimal(6,2)"), ("fouls_drawn_leading_to_shot", "decimal(6,2)"),
    ("defensive_actions_leading_to_shot", "decimal(6,2)"), ("goal_creating_actions", "decimal(6,2)"),
    ("live_ball_passes_leading_to_goal", "decimal(6,2)"),
    ("dead_ball_passes_leading_to_goal", "decimal(6,2)"),
    ("successful_dribbles_leading_to_goal", "decimal(6,2)"),
    ("shots_leading_to_goal_scoring_shot", "decimal(6,2)"), ("fouls_drawn_leading_to_goal", "decimal(6,2)"),
    ("defensive_actions_leading_to_goal", "decimal(6,2)"), ("tackles", "decimal(6,2)"),
    ("tackles_won", "decimal(6,2)"), ("tackles_in_defensive_third", "decimal(6,2)"),
    ("tackles_in_middle_third", "decimal(6,2)"), ("tackles_in_attacking_third", "decimal(6,2)"),
    ("number_of_dribblers_tackled", "decimal(6,2)"), ("percentage_of_dribblers_tackled", "decimal(6,2)"),
    ("number_of_times_dribbled_past_by_opponent", "decimal(6,2)"), ("interceptions", "decimal(6,2)"),
    ("number_of_tackles_and_interceptions", "decimal(6,2)"), ("blocks", "decimal(6,2)"),
    ("shots_blocked", "decimal(6,2)"), ("passes_blocked", "decimal(6,2)"), ("clearances", "decimal(6,2)"),
    ("errors_leading_to_opponent_shot", "decimal(6,2)"), ("pressures", "decimal(6,2)"),
    ("pressure_success_rate", "decimal(5,2)"), ("fouls_committed", "decimal(6,2)"),
    ("fouls_drawn", "decimal(6,2)"), ("yellow_cards", "decimal(6,2)"), ("red_cards", "decimal(6,2)"),
    ("second_yellow_card", "decimal(6,2)"), ("touches", "decimal(8,2)"),
    ("number_attempts_take_on_defender", "decimal(6,2)"),
    ("number_defenders_taken_on_successfully", "decimal(6,2)"),
    ("percentage_of_take_on_success", "decimal(5,2)"),
    ("number_times_tackled_by_defender_during_take_on", "decimal(6,2)"),
    ("percentage_tackled_by_defender_during_take_on", "decimal(5,2)"), ("pass_received", "decimal(8,2)"),
    ("penalty_kicks_won", "decimal(6,2)"), ("penalty_kicks_conceded", "decimal(6,2)"),
    ("penalty_kicks_attempted", "decimal(6,2)"), ("own_goals", "decimal(6,2)"),
    ("number_of_loose_balls_recovered", "decimal(6,2)"),
]

# Declared column contract of the four stored tables (Spark DDL type names).
TABLE_CONTRACTS: dict[str, list[tuple[str, str]]] = {
    PLAYERS: [
        ("player_id", "bigint"), ("player_name", "string"), ("nation", "string"),
        ("year_born", "int"), ("age", "int"), ("position", "string"), ("team", "string"),
        ("league", "string"), ("created_at", "timestamp"),
    ],
    PERFORMANCE: [("performance_id", "bigint"), ("player_id", "bigint")]
    + PERFORMANCE_STATS + [("created_at", "timestamp")],
    EVENTS: [
        ("injury_id", "bigint"), ("player_id", "bigint"), ("player_name", "string"),
        ("injury_date", "date"), ("return_date", "date"), ("days_out", "int"),
        ("injury_type", "string"), ("injury_category", "string"), ("severity", "string"),
        ("season", "string"), ("league", "string"), ("team", "string"), ("created_at", "timestamp"),
    ],
    SUMMARY: [
        ("player_id", "bigint"), ("total_injuries", "int"), ("total_days_injured", "int"),
        ("injury_prone_score", "decimal(5,3)"), ("injury_frequency", "decimal(9,2)"),
        ("muscle_injuries", "int"), ("knee_injuries", "int"), ("ankle_injuries", "int"),
        ("back_injuries", "int"), ("last_injury_date", "date"), ("avg_recovery_days", "decimal(5,1)"),
        ("chronic_injury_flag", "boolean"), ("created_at", "timestamp"), ("updated_at", "timestamp"),
    ],
}

# Columns a stored table cannot be used without.
REQUIRED_COLUMNS = {
    PLAYERS: ["player_id", "player_name"],
    PERFORMANCE: ["performance_id", "player_id"],
    EVENTS: ["injury_id", "player_id", "injury_date"],
    SUMMARY: ["player_id"],
}

PLAYER_COLUMNS = ["player_id", "player_name", "nation", "year_born", "age", "position", "team", "league"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily read one stored table."""
    return spark.read.parquet(table_path(data_dir, name))


def player_rows(players: DataFrame, performance: DataFrame) -> DataFrame:
    """``PS``: players inner-joined to their performance rows on ``player_id``.

    A player with several performance rows yields several rows, keyed by
    ``performance_id``. Both sides are large and hash-partitioned on the join key, so
    the join spreads evenly; orphan performance rows drop.
    """
    perf = performance.drop("created_at")
    return players.select(*PLAYER_COLUMNS).join(perf, "player_id", "inner")


def read_jdbc(spark: SparkSession, url: str, table_or_query: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int | None = None) -> DataFrame:
    """Read a stored table (or a parenthesized, aliased query) from a database.

    With a numeric ``partition_column`` and its bounds, the read is split into
    ``partitions`` parallel range queries instead of one connection reading everything.
    """
    props = dict(properties or {})
    if partition_column is not None:
        return spark.read.jdbc(url, table_or_query, column=partition_column, lowerBound=lower,
                               upperBound=upper, numPartitions=partitions or 1, properties=props)
    return spark.read.jdbc(url, table_or_query, properties=props)


def load_player_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_rows(load(spark, data_dir, PLAYERS), load(spark, data_dir, PERFORMANCE))


def season_events(events: DataFrame, as_of: str | None = None) -> DataFrame:
    """Injury events, optionally without those dated after ``as_of``."""
    if as_of is None:
        return events
    return events.filter(F.col("injury_date") <= F.lit(as_of).cast("date"))
