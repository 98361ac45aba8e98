"""Squad rotation: stand-ins for players who should play less."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadlens.functions.scoring import c
from squadlens.plans.injuries import AS_OF, player_event_stats
from squadlens.plans.workload import risk_alerts_frame
from squadlens.session import stored
from squadlens.sources import tables as T


def _codes(position: str) -> frozenset[str]:
    """The two-letter codes of a position: MFFW plays MF and FW."""
    return frozenset(position[i:i + 2] for i in range(0, len(position), 2))


def choose_standins(squad: pd.DataFrame) -> pd.DataFrame:
    """Let the players of one team who have a ``risk_score`` choose among the others: highest
    score first, each the free stand-in of a shared position code with the fewest minutes."""
    free: dict[frozenset[str], list[int]] = {}
    rested = squad[squad["risk_score"].isna()].sort_values(["minutes", "player_id"], ascending=False)
    order = {player: (minutes, player) for player, minutes in zip(rested["player_id"], rested["minutes"])}
    for player, position in zip(rested["player_id"], rested["position"]):
        free.setdefault(_codes(position), []).append(player)
    pairs = []
    tired = squad[squad["risk_score"].notna()].sort_values(["risk_score", "player_id"], ascending=[False, True])
    for player, position in zip(tired["player_id"], tired["position"]):
        codes = _codes(position)
        # Each list ends with its most rested player.
        fitting = [players for kind, players in free.items() if players and kind & codes]
        if fitting:
            pairs.append((player, min(fitting, key=lambda players: order[players[-1]]).pop()))
    return pd.DataFrame(pairs, columns=["player_id", "standin_id"], dtype="int64")


def plan_rotation_frame(players: DataFrame, performance: DataFrame, events: DataFrame, alerts: DataFrame,
                        as_of: str = AS_OF) -> DataFrame:
    """One row per player of ``alerts`` (``player_id``, ``risk_score``) with a stand-in.

    Stand-ins have no alert, are not injured on ``as_of`` and stand in once. Whom a player gets
    depends on the choices before, so a team is settled in one task; it holds four short
    columns per player who chooses or can be chosen.
    """
    risks = alerts.groupBy("player_id").agg(F.round(F.max("risk_score"), 9).alias("risk_score"))
    minutes = performance.groupBy("player_id").agg(F.sum("minutes_played").alias("minutes"))
    injured = player_event_stats(events, as_of).where("injured_now").select("player_id", "injured_now")
    squads = players.select("player_id", "player_name", "team", "position") \
        .join(risks, "player_id", "left").join(minutes, "player_id", "left").join(injured, "player_id", "left") \
        .where(c("risk_score").isNotNull() | c("injured_now").isNull()) \
        .withColumn("minutes", F.coalesce("minutes", F.lit(0)).cast("long")).drop("injured_now")
    squads = stored(squads, "squads")
    pairs = squads.where(c("team").isNotNull() & c("position").isNotNull()) \
        .select("team", "player_id", "position", "risk_score", "minutes") \
        .groupBy("team").applyInPandas(choose_standins, "player_id long, standin_id long")
    standins = squads.select(c("player_id").alias("standin_id"), c("player_name").alias("standin_name"),
                             c("minutes").alias("standin_minutes"))
    return squads.where(c("risk_score").isNotNull()).join(pairs, "player_id", "left") \
        .join(standins, "standin_id", "left") \
        .select("player_id", "player_name", "team", "position", "risk_score", "standin_id", "standin_name", "standin_minutes")


def plan_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """A rested, fit stand-in from the same team for every player with a risk alert."""
    players, performance = T.load(spark, data_dir, T.PLAYERS), T.load(spark, data_dir, T.PERFORMANCE)
    return plan_rotation_frame(players, performance, T.load(spark, data_dir, T.EVENTS),
                               risk_alerts_frame(T.player_rows(players, performance)))
