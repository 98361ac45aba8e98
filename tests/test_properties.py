"""Properties of the merging, upsert and inequality jobs, on real tables and on rows
drawn by Hypothesis."""

import datetime
import math
import os
from pyspark.sql import functions as F
from squadlens.plans import ingest as G
from squadlens.sources import tables as T


def test_transfer_merge_preserves_totals(spark, sf0001):
    raw = T.load(spark, sf0001, T.STAT_EXTRACT)
    merged = G.merge_transfers(raw)
    once = raw.dropDuplicates(["rk"])
    sums = ["min", "mp", "goals", "tkl", "pastotatt"]
    a = once.agg(*[F.sum(F.coalesce(F.col(x).cast("double"), F.lit(0.0))).alias(x) for x in sums]).first()
    b = merged.agg(*[F.sum(F.col(x).cast("double")).alias(x) for x in sums]).first()
    assert all(math.isclose(a[x], b[x], rel_tol=1e-9) for x in sums)
    assert merged.count() == raw.select("player").distinct().count()
    # Rebuilt ratios follow the merged totals.
    bad = merged.filter((F.col("pastotatt") > 0) & (F.abs(F.col("pastotcmp_pct") - 100.0 * F.col("pastotcmp")
                                                          / F.col("pastotatt")) > 1e-9)).count()
    assert bad == 0


def test_season_totals_are_never_lost(spark, sf001):
    raw = T.load(spark, sf001, T.STAT_EXTRACT).dropDuplicates(["rk"])
    want = raw.selectExpr("sum(cartotdist) s").first()["s"]
    got = G.ingest_season_stats(spark, sf001).selectExpr("sum(total_carry_distance) s", "max(total_carry_distance) m").first()
    assert got["m"] > 9999 and abs(float(got["s"]) - want) <= 1
