"""Ingestion: raw season statistics and scraped injury reports into stored tables.

Statistics: deduplicate exact copies, merge a transferred player's club rows into one
row (first non-null identity by file rank, summed totals, minutes-weighted rates,
rebuilt ratios), rename to the stored names, round to the stored types and key by a
hash of the natural key.

Injuries: stack extracts, parse dates, durations and seasons, classify, match to
stored players by a normalized name key, and write events partitioned by season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadlens.functions.injury_text import (injury_category, normalize_season, parse_duration_days,
                                             parse_report_date, season_of_date, severity, title_name_key)
from squadlens.functions.scoring import c
from squadlens.operators.scalars import with_scalars
from squadlens.session import scratch_path, stored
from squadlens.sources import tables as T
from squadlens.sources.files import stack_extracts, write_partitioned

# Stored statistic -> column of the raw extract (its header lower-cased, with '%' as
# '_pct', '/' as '_per_', '+' as '_plus_'; '90s', '2CrdY' and 'Int' renamed).
STAT_SOURCES = [
    ("minutes_played", "min"), ("games_played", "mp"), ("games_started", "starts"),
    ("carries", "carries"), ("total_carry_distance", "cartotdist"), ("progressive_carry_distance", "carprgdist"),
    ("progressive_carries", "carprog"), ("carries_into_18", "cpa"), ("dispossessed_carries", "cardis"),
    ("missed_carries", "carmis"), ("aerial_duels_won", "aerwon"), ("aerial_duels_lost", "aerlost"),
    ("aerial_duels_won_percentage", "aerwon_pct"), ("passes_completed", "pastotcmp"),
    ("passes_attempted", "pastotatt"), ("pass_completion_percentage", "pastotcmp_pct"),
    ("total_passes_distance", "pastotdist"), ("progressive_pass_distance", "pastotprgdist"),
    ("progressive_passes_count", "pasprog"), ("progressive_pass_received", "recprog"),
    ("short_passes_completed", "passhocmp"), ("short_passes_attempted", "passhoatt"),
    ("short_pass_completion_percentage", "passhocmp_pct"), ("medium_passes_completed", "pasmedcmp"),
    ("medium_passes_attempted", "pasmedatt"), ("medium_pass_completion_percentage", "pasmedcmp_pct"),
    ("long_passes_completed", "pasloncmp"), ("long_passes_attempted", "paslonatt"),
    ("long_pass_completion_percentage", "pasloncmp_pct"), ("shots", "shots"), ("shots_on_target", "sot"),
    ("shots_on_target_percentage", "sot_pct"), ("goals", "goals"), ("goals_per_shot", "g_per_sh"),
    ("goals_per_shot_on_target", "g_per_sot"), ("assists", "assists"), ("assisted_shots", "pasass"),
    ("completed_passes_into_18", "ppa"), ("completed_crosses_into_18", "crspa"),
    ("live_ball_passes", "paslive"), ("dead_ball_passes", "pasdead"),
    ("passes_attempted_from_free_kicks", "pasfk"), ("passes_offside", "pasoff"), ("crosses", "crs"),
    ("offsides", "off"), ("passes_blocked_by_opponent", "pasblocks"), ("shot_creating_actions", "sca"),
    ("shot_creating_actions_from_live_ball", "scapasslive"),
    ("shot_creating_actions_from_dead_ball", "scapassdead"),
    ("successful_dribbles_leading_to_shot", "scadrib"), ("shots_leading_to_another_shot", "scash"),
    ("fouls_drawn_leading_to_shot", "scafld"), ("defensive_actions_leading_to_shot", "scadef"),
    ("goal_creating_actions", "gca"), ("live_ball_passes_leading_to_goal", "gcapasslive"),
    ("dead_ball_passes_leading_to_goal", "gcapassdead"), ("successful_dribbles_leading_to_goal", "gcadrib"),
    ("shots_leading_to_goal_scoring_shot", "gcash"), ("fouls_drawn_leading_to_goal", "gcafld"),
    ("defensive_actions_leading_to_goal", "gcadef"), ("tackles", "tkl"), ("tackles_won", "tklwon"),
    ("tackles_in_defensive_third", "tkldef3rd"), ("tackles_in_middle_third", "tklmid3rd"),
    ("tackles_in_attacking_third", "tklatt3rd"), ("number_of_dribblers_tackled", "tkldri"),
    ("percentage_of_dribblers_tackled", "tkldri_pct"),
    ("number_of_times_dribbled_past_by_opponent", "tkldripast"), ("interceptions", "intercepts"),
    ("number_of_tackles_and_interceptions", "tkl_plus_int"), ("blocks", "blocks"),
    ("shots_blocked", "blksh"), ("passes_blocked", "blkpass"), ("clearances", "clr"),
    ("errors_leading_to_opponent_shot", "err"), ("fouls_committed", "fls"), ("fouls_drawn", "fld"),
    ("yellow_cards", "crdy"), ("red_cards", "crdr"), ("second_yellow_card", "crdy2"), ("touches", "touches"),
    ("number_attempts_take_on_defender", "toatt"), ("number_defenders_taken_on_successfully", "tosuc"),
    ("percentage_of_take_on_success", "tosuc_pct"),
    ("number_times_tackled_by_defender_during_take_on", "totkl"),
    ("percentage_tackled_by_defender_during_take_on", "totkl_pct"), ("pass_received", "rec"),
    ("penalty_kicks_won", "pkwon"), ("penalty_kicks_conceded", "pkcon"), ("penalty_kicks_attempted", "pkatt"),
    ("own_goals", "og"), ("number_of_loose_balls_recovered", "recov"),
]

# Stored identity column -> raw column.
IDENTITY_SOURCES = [("player_name", "player"), ("nation", "nation"), ("position", "pos"), ("team", "squad"),
                    ("league", "comp"), ("age", "age"), ("year_born", "born")]

# Ratios rebuilt from merged totals: raw column -> (numerator, denominator, scale).
RATIO_RULES = {
    "pastotcmp_pct": ("pastotcmp", "pastotatt", 100.0),
    "passhocmp_pct": ("passhocmp", "passhoatt", 100.0),
    "pasmedcmp_pct": ("pasmedcmp", "pasmedatt", 100.0),
    "pasloncmp_pct": ("pasloncmp", "paslonatt", 100.0),
    "sot_pct": ("sot", "shots", 100.0),
    "tosuc_pct": ("tosuc", "toatt", 100.0),
    "tkldri_pct": ("tkldri", "tkldriatt", 100.0),
    "g_per_sh": ("goals", "shots", 1.0),
    "g_per_sot": ("goals", "sot", 1.0),
}
AERIAL_RATIO = "aerwon_pct"
# Rates with no totals to rebuild from: minutes-weighted means over the merged rows.
WEIGHTED_RATES = ["totkl_pct"]
RAW_TEXT_FIRST = ["nation", "pos", "comp", "age", "born", "rk", "matches"]


def merge_transfers(raw: DataFrame, key: str = "player", order_by: str = "rk") -> DataFrame:
    """One row per ``key``: first non-null identity value in file order, clubs as sorted
    distinct names joined by ' + ', totals summed (all-NULL sums are 0), listed rates
    minutes-weighted, and ratios rebuilt from the merged totals.

    Exact copies (equal ``rk``) are dropped first so they are not double counted.
    One grouped aggregation: partial aggregation merges a player's rows map-side.
    """
    rows = raw.dropDuplicates([order_by]) if order_by in raw.columns else raw
    numeric = [f.name for f in rows.schema.fields
               if f.dataType.typeName() in ("double", "long", "integer", "decimal")
               and f.name not in (key, *RAW_TEXT_FIRST)]
    aggs = [F.min_by(c(x), F.when(c(x).isNotNull(), c(order_by))).alias(x) for x in RAW_TEXT_FIRST
            if x in rows.columns and x != order_by]
    aggs.append(F.min(order_by).alias(order_by))
    aggs.append(F.array_join(F.array_sort(F.collect_set("squad")), " + ").alias("squad"))
    minutes = c("min").cast("double")
    for x in numeric:
        if x in WEIGHTED_RATES:
            valid = c(x).isNotNull() & minutes.isNotNull()
            wsum = F.sum(F.when(valid, c(x) * minutes))
            wtot = F.sum(F.when(valid, minutes))
            aggs.append(F.coalesce(F.when(wtot != 0, wsum / wtot), F.avg(c(x)), F.lit(0.0)).alias(x))
        elif x in RATIO_RULES or x == AERIAL_RATIO:
            aggs.append(F.first(c(x)).alias(f"__orig_{x}"))
        else:
            aggs.append(F.coalesce(F.sum(x), F.lit(0)).alias(x))
    merged = rows.groupBy(key).agg(*aggs)
    rebuilt = {}
    for x, (num, den, scale) in RATIO_RULES.items():
        if x in numeric and num in merged.columns and den in merged.columns:
            rebuilt[x] = F.coalesce(F.try_divide(F.lit(scale) * c(num), c(den)), F.lit(0.0))
    if AERIAL_RATIO in numeric:
        rebuilt[AERIAL_RATIO] = F.coalesce(
            F.try_divide(F.lit(100.0) * c("aerwon"), c("aerwon") + c("aerlost")), F.lit(0.0))
    merged = merged.withColumns(rebuilt)
    return merged.drop(*[x for x in merged.columns if x.startswith("__orig_")])


def conform_stats(merged: DataFrame, legacy_rounding: bool = False) -> DataFrame:
    """Rename to stored names, round each statistic to its stored scale (half-even) and
    widen the type so that every season total fits. ``legacy_rounding`` rounds every
    decimal to a whole number."""
    types = dict(T.PERFORMANCE_STATS)
    cols = []
    for stored, raw in IDENTITY_SOURCES:
        typ = "int" if stored in ("age", "year_born") else "string"
        cols.append(c(raw).try_cast(typ).alias(stored))
    for stored, raw in STAT_SOURCES:
        typ = types[stored]
        if typ.startswith("decimal"):
            scale = 0 if legacy_rounding else int(typ.split(",")[1].rstrip(")"))
            cols.append(F.bround(c(raw).cast("double"), scale).try_cast(f"decimal(18,{scale})").alias(stored))
        else:
            cols.append(F.bround(c(raw).cast("double"), 0).try_cast(typ).alias(stored))
    cols += [F.lit(None).cast("decimal(6,2)").alias("pressures"),
             F.lit(None).cast("decimal(5,2)").alias("pressure_success_rate")]
    return merged.select(c("rk").alias("rank"), *cols)


def ingest_season_stats_frame(raw: DataFrame) -> DataFrame:
    """Merged, renamed and typed season statistics with a hashed ``player_id``."""
    conformed = conform_stats(merge_transfers(raw))
    return conformed.select(F.xxhash64("player_name").alias("player_id"), *conformed.columns)


def split_season_stats(stats: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The players and their season statistics as two stored tables, linked by
    ``player_id``. A merged player has one row in each."""
    now = F.current_timestamp().alias("created_at")
    players = stats.select(*T.PLAYER_COLUMNS, now)
    performance = stats.select(c("player_id").alias("performance_id"), "player_id", *[x for x, _ in T.PERFORMANCE_STATS], now)
    return players, performance


def ingest_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge transferred players' club rows and conform the raw extract to stored types."""
    return ingest_season_stats_frame(T.load(spark, data_dir, T.STAT_EXTRACT))


def collapse_performance_frame(performance: DataFrame) -> DataFrame:
    """Merge stored performance rows sharing a ``player_id``: counts summed, pass
    completion rebuilt from the summed passes, latest ``created_at``."""
    ints = ["minutes_played", "games_played", "games_started"]
    decs = ["goals", "assists", "shots", "shots_on_target", "passes_completed", "passes_attempted", "tackles",
            "tackles_won", "interceptions", "blocks", "clearances", "fouls_committed", "fouls_drawn",
            "yellow_cards", "red_cards"]
    g = performance.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.coalesce(F.sum(x), F.lit(0)).cast("long").alias(x) for x in ints],
        *[F.coalesce(F.sum(x), F.lit(0)).cast("decimal(16,2)").alias(x) for x in decs],
        F.max("created_at").alias("created_at"))
    pct = F.when(c("passes_attempted") == 0, F.lit(0.0)).otherwise(
        F.round(F.lit(100.0) * c("passes_completed").cast("double") / c("passes_attempted").cast("double"), 2))
    return g.select("player_id", "rows", *ints, *decs, pct.cast("decimal(7,2)").alias("pass_completion_percentage"),
                    "created_at")


def collapse_performance_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge stored performance rows that share a player id into one row per player."""
    return collapse_performance_frame(T.load(spark, data_dir, T.PERFORMANCE))


# ---------------------------------------------------------------------------
# Injury reports
# ---------------------------------------------------------------------------

REPORT_COLUMNS = ["player_name", "season_injured", "injury", "injured_since", "injured_until", "duration",
                  "league", "extract_date"]
TARGET_SEASON = "23/24"


COPIES_AT_ONCE = 10_000


def _each_copy(rows: DataFrame, copies: str) -> DataFrame:
    """Every row as often as its ``copies`` say, numbered from 1 in ``copy_no``. In blocks,
    so that a report repeated very often makes no long list."""
    n, first = c(copies).cast("int"), c("__block") * COPIES_AT_ONCE
    blocks = rows.withColumn("__block", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / COPIES_AT_ONCE).cast("int"))))
    return blocks.withColumn("copy_no", F.explode(F.sequence(first + 1, F.least(first + COPIES_AT_ONCE, n)))) \
        .drop("__block", copies)


def parse_reports(raw: DataFrame, season: str | None = TARGET_SEASON) -> DataFrame:
    """Parse and filter raw reports of one season, or of all, before matching.

    Adds ``injury_date``, ``return_date``, ``days_out``, ``season``, ``name_key``,
    ``injury_category``, ``severity`` and ``report_id`` (a deterministic id that also
    separates repeated identical rows). Keeps the season's rows with a positive
    duration and a trimmed name longer than two characters. Columns that ``raw`` lacks are
    read as missing values.

    Identical reports are counted, parsed once and numbered from their count, so they never
    gather in one task.
    """
    reports = raw.select(*[c(x) if x in raw.columns else F.lit(None).cast("string").alias(x) for x in REPORT_COLUMNS])
    given = F.trim(c("season_injured"))
    injured = parse_report_date(c("injured_since"))
    season_col = F.when(given.isNull() | (given == ""),
                        F.coalesce(season_of_date(injured), F.lit(season).cast("string"))).otherwise(normalize_season(given))
    parsed = reports.groupBy(*REPORT_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).withColumns({
        "injury_date": injured, "return_date": parse_report_date(c("injured_until")),
        "days_out": parse_duration_days(c("duration")), "season": season_col})
    kept = parsed.filter((c("days_out") > 0) & (F.length(F.trim(c("player_name"))) > 2))
    if season is not None:
        kept = kept.filter(c("season") == season)
    return _each_copy(kept, "copies").withColumns({
        "name_key": title_name_key(c("player_name")),
        "injury_category": injury_category(c("injury")),
        "severity": severity(c("days_out")),
        "report_id": F.xxhash64(*[c(x).cast("string") for x in REPORT_COLUMNS], c("copy_no")),
    }).drop("copy_no")


def player_keys(players: DataFrame) -> DataFrame:
    return players.select("player_id", c("player_name").alias("stored_name"), c("team").alias("stored_team"),
                          c("league").alias("stored_league"), title_name_key(c("player_name")).alias("name_key"))


EVENT_COLUMNS = ["injury_id", "player_id", "player_name", "injury_date", "return_date", "days_out", "injury_type",
                 "injury_category", "severity", "season", "league", "team"]


EVENTS_PER_TASK = 500_000


def event_parts(parsed: DataFrame, players: DataFrame) -> int:
    """In how many parts to match the reports so that each yields about ``EVENTS_PER_TASK``
    events. Namesakes multiply: a task may match far more events than it reads reports."""
    reports = parsed.groupBy("name_key").agg(F.count(F.lit(1)).alias("reports"))
    namesakes = player_keys(players).groupBy("name_key").agg(F.count(F.lit(1)).alias("players"))
    events = reports.join(namesakes.hint("merge"), "name_key").agg(F.sum(c("reports") * c("players"))).first()[0]
    return 1 + (events or 0) // EVENTS_PER_TASK


def match_reports(parsed: DataFrame, players: DataFrame, parts: int | None = None) -> DataFrame:
    """Inner join on the name key; a report matching namesakes yields one event each.

    With ``parts`` both sides are dealt into so many parts by name and merged there, so that
    writing the events takes little memory per task and neither side passes through the driver.
    """
    keys = player_keys(players)
    if parts is not None:
        parsed, keys = parsed.repartition(parts, "name_key"), keys.repartition(parts, "name_key").hint("merge")
    j = parsed.join(keys, "name_key", "inner")
    return j.select(F.xxhash64(c("report_id"), c("player_id")).alias("injury_id"), "player_id",
                    c("stored_name").alias("player_name"), "injury_date", "return_date",
                    c("days_out").cast("int").alias("days_out"), c("injury").alias("injury_type"),
                    "injury_category", "severity", "season", c("stored_league").alias("league"),
                    c("stored_team").alias("team"))


def match_rate_frame(parsed: DataFrame, players: DataFrame) -> DataFrame:
    """Matched, total and rate over kept reports, with each distinct unmatched key."""
    keys = player_keys(players).select("name_key").distinct()
    flagged = parsed.join(keys.withColumn("__hit", F.lit(True)), "name_key", "left")
    totals = flagged.agg(F.count(F.lit(1)).alias("total"), F.count_if(c("__hit").isNotNull()).alias("matched"))
    totals = totals.withColumn("match_rate", F.coalesce(F.try_divide(c("matched").cast("double"),
                                                                     c("total").cast("double")), F.lit(0.0)))
    unmatched = flagged.filter(c("__hit").isNull()).select(c("name_key").alias("unmatched_name")).distinct()
    # When every report matches, the totals alone make one row.
    complete = totals.filter(c("matched") == c("total")).withColumn("unmatched_name", F.lit(None).cast("string"))
    return with_scalars(unmatched, totals).select(*complete.columns).unionByName(complete)


def injury_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many parsed reports of the season match a known player; the names that do not."""
    parsed = stored(parse_reports(stack_extracts([T.load(spark, data_dir, T.INJURY_REPORTS)])), "parsed-reports")
    return match_rate_frame(parsed, T.load(spark, data_dir, T.PLAYERS))


def ingest_injury_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          season: str = TARGET_SEASON) -> DataFrame:
    """Parse, classify and match one season's reports and store them as injury events.

    The events are written partitioned by season to a new folder (``out_dir`` or one
    under the checkpoint root) and returned as read back; the match-rate report is
    written beside them.
    """
    reports = stack_extracts([T.load(spark, data_dir, T.INJURY_REPORTS)])
    players = T.load(spark, data_dir, T.PLAYERS)
    parsed = stored(parse_reports(reports, season), "parsed-reports")
    base = (out_dir or scratch_path(spark, "injury_ingest")).rstrip("/")
    match_rate_frame(parsed, players).write.mode("overwrite").json(f"{base}/match_rate")
    events = match_reports(parsed, players, event_parts(parsed, players))
    write_partitioned(events, f"{base}/injury_events", "season")
    return spark.read.parquet(f"{base}/injury_events").select(*EVENT_COLUMNS)


def injury_integration_report_frame(parsed: DataFrame, players: DataFrame, events: DataFrame,
                                    summary: DataFrame, k: int = 10) -> DataFrame:
    """One nested row: load counts, match rate, the most injury-prone players and
    per-category statistics. Every nested list is a bounded top-k or per-category table."""
    from squadlens.plans.injuries import category_stats_frame, most_injury_prone_frame
    rate = match_rate_frame(parsed, players).agg(
        F.first("total").alias("reports_kept"), F.first("matched").alias("reports_matched"),
        F.first("match_rate").alias("match_rate"),
        F.count("unmatched_name").alias("unmatched_names"))
    matched = match_reports(parsed, players).agg(F.count(F.lit(1)).alias("events_loaded"),
                                                 F.count_distinct("player_id").alias("players_matched"))
    prone = most_injury_prone_frame(players, summary, k).agg(
        F.sort_array(F.collect_list(F.struct(
            (-c("injury_prone_score")).alias("order"), "player_id", "player_name", "team", "total_injuries",
            "injury_prone_score"))).alias("__p"))
    prone = prone.select(F.transform("__p", lambda x: x.dropFields("order")).alias("most_injury_prone"))
    cats = category_stats_frame(events).agg(
        F.array_sort(F.collect_list(F.struct("injury_category", "injuries", "avg_days"))).alias("category_stats"))
    return with_scalars(with_scalars(with_scalars(rate, matched), prone), cats)


def injury_integration_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One nested report of an injury load, also written as a JSON document."""
    parsed = stored(parse_reports(stack_extracts([T.load(spark, data_dir, T.INJURY_REPORTS)])), "parsed-reports")
    report = injury_integration_report_frame(parsed, T.load(spark, data_dir, T.PLAYERS),
                                             T.load(spark, data_dir, T.EVENTS), T.load(spark, data_dir, T.SUMMARY))
    base = (out_dir or scratch_path(spark, "integration_report")).rstrip("/")
    report.coalesce(1).write.mode("overwrite").json(base)
    return spark.read.schema(report.schema).json(base)
