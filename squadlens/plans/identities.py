"""Who is who in the raw season extract: namesakes told apart, moved players put together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squadlens.functions.scoring import c
from squadlens.operators.ranking import join_null_safe
from squadlens.plans.ingest import conform_stats, merge_transfers, split_season_stats
from squadlens.session import scratch_path, stored
from squadlens.sources import tables as T

IDENTITY = ["player", "nation", "born"]
ROW_OWNERS = "player_rows"


def repaired_name(name: Column) -> Column:
    """The name without outer white space; UTF-8 text that was read as Latin-1 is read anew."""
    latin = F.when(name.rlike(r"\A[\x00-\xFF]*\z"), F.encode(name, "ISO-8859-1")).cast("string")
    return F.regexp_replace(F.coalesce(F.try_validate_utf8(latin), name), r"(?U)\A\s+|\s+\z", "")


def row_owners(rows: DataFrame) -> DataFrame:
    """The player behind each ``rk``, named by the lowest ``rk`` of that player (``first_rk``).

    ``rows`` has each ``rk`` once. Rows of one name, nation and birth year are one player. A row
    without nation or birth year joins the one player of its name that it does not contradict;
    if there are none or several, it is a player of its own.
    """
    types = {f.name: f.dataType for f in rows.schema.fields}

    def known_by(*columns: str) -> Column:
        return F.struct(*[(c(x) if x in columns else F.lit(None).cast(types[x])).alias(x) for x in IDENTITY[1:]])

    complete = rows.where(c("nation").isNotNull() & c("born").isNotNull()).groupBy(*IDENTITY).agg(F.min("rk").alias("owner"))
    signs = complete.select("player", "owner", F.explode(F.array(
        known_by("nation", "born"), known_by("nation"), known_by("born"), known_by())).alias("sign")) \
        .groupBy("player", "sign.nation", "sign.born").agg(F.count(F.lit(1)).alias("players"), F.min("owner").alias("owner")) \
        .where("players = 1").drop("players")
    owned = join_null_safe(rows.select("rk", *IDENTITY), signs, IDENTITY, "left") \
        .select("rk", F.coalesce("owner", "rk").alias("owner"))
    return owned.join(owned.groupBy("owner").agg(F.min("rk").alias("first_rk")), "owner").select("rk", "first_rk")


def identified_players(rows: DataFrame) -> DataFrame:
    """One row per ``first_rk`` of ``rows``, with clubs, leagues and totals of all its rows."""
    people = rows.groupBy("first_rk").agg(
        F.min_by("player", "rk").alias("player_name"), F.max("nation").alias("nation"), F.max("born").alias("born"),
        F.min_by("pos", F.when(c("pos").isNotNull(), c("rk"))).alias("position"),
        F.array_sort(F.collect_set("squad")).alias("clubs"), F.array_sort(F.collect_set("comp")).alias("leagues"),
        F.coalesce(F.sum("mp"), F.lit(0)).alias("games"), F.coalesce(F.sum("min"), F.lit(0)).alias("minutes"),
        F.count(F.lit(1)).alias("extract_rows"))
    names = people.groupBy("player_name").agg((F.count(F.lit(1)) - 1).alias("namesakes"))
    return join_null_safe(people, names, ["player_name"])


def identify_players(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The real players of the raw season extract, each with the rows of all their clubs.

    Under ``out_dir`` it stores the players and their merged season statistics as tables linked
    by ``player_id`` (the ``first_rk``), and the player that each row belongs to.
    """
    base = out_dir or scratch_path(spark, "identities")
    rows = T.load(spark, data_dir, T.STAT_EXTRACT).dropDuplicates(["rk"]).withColumn("player", repaired_name(c("player")))
    rows = stored(rows, "extract-rows")
    row_owners(rows).write.mode("overwrite").parquet(T.table_path(base, ROW_OWNERS))
    rows = rows.join(spark.read.parquet(T.table_path(base, ROW_OWNERS)), "rk")
    people = stored(identified_players(rows), "identified-players")
    merged = merge_transfers(rows, key="first_rk").join(people.select("first_rk", c("player_name").alias("player")), "first_rk")
    stats = conform_stats(merged).withColumn("player_id", c("rank"))
    for name, table in zip((T.PLAYERS, T.PERFORMANCE), split_season_stats(stats)):
        table.write.mode("overwrite").parquet(T.table_path(base, name))
    return people.select("first_rk", "player_name", "nation", "born", "position", "clubs", "leagues", "games", "minutes",
                         "extract_rows", "namesakes")
