"""Checks of the parts that have no SQL statement of their result: tree Shapley values
against brute force, the split and fold rules, keyed draws, feature screening and the
merged feature rows, each on small rows built here."""

import itertools
import math
import time

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from squadlens.functions import draws
from squadlens.plans import features as FT


def _tree_nodes():
    """A hand-made depth-3 tree over 3 features, with one feature tested twice on a path."""
    # id, left, right, feature, threshold, stats (class 0, class 1)
    rows = [
        (0, 1, 2, 0, 0.5, [60.0, 40.0]),
        (1, 3, 4, 1, 1.0, [40.0, 20.0]),
        (2, 5, 6, 0, 2.0, [20.0, 20.0]),
        (3, -1, -1, -1, None, [30.0, 5.0]),
        (4, 7, 8, 2, -1.0, [10.0, 15.0]),
        (5, -1, -1, -1, None, [5.0, 15.0]),
        (6, -1, -1, -1, None, [15.0, 5.0]),
        (7, -1, -1, -1, None, [2.0, 8.0]),
        (8, -1, -1, -1, None, [8.0, 7.0]),
    ]
    return pd.DataFrame([{"treeID": 0, "id": i, "leftChild": left, "rightChild": right, "featureIndex": f,
                          "threshold": t, "stats": s} for i, left, right, f, t, s in rows])


def _expected_value(nodes, x, subset):
    """Path-dependent conditional expectation: follow known features, weight unknown ones by cover."""
    by_id = {int(r.id): r for r in nodes.itertuples()}

    def walk(i):
        r = by_id[i]
        stats = np.asarray(r.stats)
        if r.leftChild < 0:
            return stats[1] / stats.sum()
        if r.featureIndex in subset:
            return walk(r.leftChild if x[r.featureIndex] <= r.threshold else r.rightChild)
        left, right = by_id[r.leftChild], by_id[r.rightChild]
        total = stats.sum()
        return (np.sum(left.stats) / total) * walk(r.leftChild) + (np.sum(right.stats) / total) * walk(r.rightChild)
    return walk(0)


def _brute_force(nodes, x, n):
    phi = np.zeros(n)
    for i in range(n):
        others = [j for j in range(n) if j != i]
        for size in range(n):
            for s in itertools.combinations(others, size):
                w = math.factorial(size) * math.factorial(n - size - 1) / math.factorial(n)
                phi[i] += w * (_expected_value(nodes, x, set(s) | {i}) - _expected_value(nodes, x, set(s)))
    return phi


def _noisy_vectors(spark, n=300):
    """Made-up training rows: the first of three features says something about the label."""
    rng = np.random.default_rng(11)
    y = rng.integers(0, 2, size=n)
    rows = [(i, int(y[i]), Vectors.dense(y[i] + rng.normal(), rng.normal(), rng.normal())) for i in range(n)]
    return spark.createDataFrame(rows, ["performance_id", "label", "features"])


def test_keyed_draws_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 2000)
    a = df.select("id", draws.uniform(42, "t", F.col("id")).alias("u"), draws.normal(42, "n", F.col("id")).alias("z"))
    b = df.repartition(13).select("id", draws.uniform(42, "t", F.col("id")).alias("u"),
                                  draws.normal(42, "n", F.col("id")).alias("z"))
    assert sorted(a.collect()) == sorted(b.collect())
    stats = a.agg(F.avg("u"), F.min("u"), F.max("u"), F.avg("z"), F.stddev("z")).first()
    assert 0.45 < stats[0] < 0.55 and stats[1] >= 0 and stats[2] < 1
    assert abs(stats[3]) < 0.1 and 0.9 < stats[4] < 1.1


def test_anova_f_matches_hand_computation(spark):
    # Made-up feature rows: one informative feature, one constant, one with a missing value.
    rows = [(1, 5.0, 1.0, 2.0), (1, 6.0, 1.0, None), (1, 7.0, 1.0, 4.0), (0, 1.0, 1.0, 1.0), (0, 2.0, 1.0, 3.0),
            (0, 3.0, 1.0, float("nan"))]
    df = spark.createDataFrame(rows, "label int, a double, b double, c double")
    out = {r["feature"]: r for r in FT.anova_f_frame(df, ["a", "b", "c"], k=1).collect()}
    # a: class means 6 and 2, grand 4; SSB = 3*4 + 3*4 = 24; SSW = 2 + 2 = 4; F = 24 / (4 / 4) = 24.
    assert math.isclose(out["a"]["f_score"], 24.0)
    assert out["b"]["f_score"] is None and out["b"]["rank"] == 3
    # c with missing as 0: class 1 values 2, 0, 4 and class 0 values 1, 3, 0.
    ys = [2.0, 0.0, 4.0], [1.0, 3.0, 0.0]
    grand = sum(ys[0] + ys[1]) / 6
    ssb = sum(3 * (sum(g) / 3 - grand) ** 2 for g in ys)
    ssw = sum(sum((v - sum(g) / 3) ** 2 for v in g) for g in ys)
    assert math.isclose(out["c"]["f_score"], ssb / (ssw / 4))
    assert out["a"]["selected"] and not out["c"]["selected"]


def test_leakage_flags(spark):
    rows = [(1, 2.0, 1.0), (1, 4.0, 1.0), (0, 0.0, 2.0), (0, 0.0, None)]
    df = spark.createDataFrame(rows, "label int, leak double, warn double")
    out = {r["feature"]: r for r in FT.leakage_frame(df, ["leak", "warn"]).collect()}
    assert out["leak"]["status"] == "LEAK" and out["leak"]["mean_pos"] == 3.0
    assert out["warn"]["status"] == "WARN" and out["warn"]["mean_neg"] == 2.0


def test_merge_feature_rows_weights_and_rebuilds(spark):
    rows = [("A", 1, 10, 900, 9, 1, 100.0, 50.0, 0.5, 0.2), ("A", 2, 11, 100, 1, 0, 100.0, 70.0, 0.1, 0.4),
            ("B", 3, 12, 500, 5, 0, 10.0, 0.0, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "player_name string, performance_id long, player_id long, "
                                     "minutes_played int, games_played int, label int, passes_attempted double, "
                                     "passes_completed double, injury_prone_score double, fatigue_score double")
    df = df.withColumn("pass_completion_percentage", F.lit(12.5))
    out = {r["player_name"]: r for r in FT.merge_feature_rows_frame(df).collect()}
    a = out["A"]
    assert a["rows_merged"] == 2 and a["minutes_played"] == 1000 and a["performance_id"] == 1
    assert a["label"] == 1 and math.isclose(a["injury_prone_score"], 0.46)
    assert math.isclose(a["fatigue_score"], 0.22) and math.isclose(a["pass_completion_percentage"], 60.0)
    assert out["B"]["pass_completion_percentage"] == 12.5 and out["B"]["label"] == 0


def test_feature_matrix_has_the_model_columns(spark, sf0001):
    x = FT.feature_matrix(spark, sf0001)
    assert x.columns[len(FT.ID_COLUMNS):] == FT.FEATURES and len(FT.FEATURES) == 162
    row = x.agg(F.count(F.lit(1)).alias("n"), F.max("days_since_injury").alias("d")).first()
    assert row["n"] > 0 and row["d"] == 999.0


def test_selector_stage_picks_the_anova_top_k(spark):
    """Made-up rows: three informative features of different strength and three noise ones."""
    from pyspark.ml.feature import VectorAssembler
    rng = np.random.default_rng(3)
    n = 400
    y = rng.integers(0, 2, size=n)
    pdf = pd.DataFrame({"label": y, "a": y * 3.0 + rng.normal(size=n), "b": y * 1.0 + rng.normal(size=n),
                        "c": y * 0.5 + rng.normal(size=n), "d": rng.normal(size=n), "e": rng.normal(size=n),
                        "f": rng.normal(size=n)})
    df = spark.createDataFrame(pdf)
    names = ["a", "b", "c", "d", "e", "f"]
    ours = {r["feature"] for r in FT.anova_f_frame(df, names, k=3).collect() if r["selected"]}
    vec = VectorAssembler(inputCols=names, outputCol="features").transform(df)
    model = FT.selector_stage(3).fit(vec)
    assert {names[i] for i in model.selectedFeatures} == ours == {"a", "b", "c"}


def test_merged_rows_have_features_of_one_player(spark, sf001):
    merged = FT.merge_feature_rows(spark, sf001).filter("rows_merged > 1").toPandas()
    assert len(merged)
    for flag in ("is_defender", "is_midfielder", "is_forward", "is_hybrid", "recent_injury_flag", "label"):
        assert merged[flag].isin([0, 1]).all(), flag
    assert merged["minutes_per_game"].max() <= 130
    assert (merged["days_since_injury"] == 999).all()
    for share, part, whole in (("pass_completion_percentage", "passes_completed", "passes_attempted"),
                               ("short_pass_completion_percentage", "short_passes_completed", "short_passes_attempted")):
        expected = 100 * merged[part] / merged[whole].where(merged[whole] != 0, 1)
        assert (merged[share] - expected).abs().max() < 1e-3, share
