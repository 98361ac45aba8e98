"""The distributed rank plan gives exactly what native windows and percentiles give."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from squadlens.operators import ranking as R
from squadlens.sources import tables as T


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("groups", [[], ["position"]])
def test_ranks_equal_native_windows(spark, folder, groups):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    ps = T.load_player_rows(spark, data).select(
        "performance_id", "position", "age", "minutes_played",
        (F.col("tackles") + F.col("interceptions")).alias("ti"))
    metrics = ["age", "minutes_played", "ti"]
    ascending = {m: Window.partitionBy(*groups).orderBy(F.asc_nulls_last(m)) for m in metrics}
    expected = ps.select("*", *[F.percent_rank().over(w).alias(f"{m}_pct") for m, w in ascending.items()])
    assert _rows(R.with_percent_ranks(ps, "performance_id", metrics, groups)) == _rows(expected)
    descending = Window.partitionBy(*groups).orderBy(F.desc_nulls_last("ti"))
    found = R.with_rank_desc(ps, "ti", "r", groups).select(*ps.columns, "r")
    assert _rows(found) == _rows(ps.withColumn("r", F.rank().over(descending)))


def test_quantiles_equal_native_percentiles(spark, sf0001):
    ev = T.load(spark, sf0001, T.EVENTS).select("injury_category", F.col("days_out").cast("double").alias("v"))
    found = R.exact_quantiles(ev, ["injury_category"], "v", [0.25, 0.5, 0.75], ["q1", "q2", "q3"]).collect()
    expected = {r[0]: r[1] for r in ev.groupBy("injury_category").agg(F.percentile("v", [0.25, 0.5, 0.75])).collect()}
    assert {r[0] for r in found} == set(expected)
    for r in found:
        assert list(r)[1:] == pytest.approx(expected[r[0]], abs=1e-9)


def test_running_counts_equal_native_windows(spark, sf0001):
    ps = T.load_player_rows(spark, sf0001).filter(F.col("minutes_played").isNotNull())
    counts = ps.groupBy("team", "minutes_played").agg(F.count(F.lit(1)).alias("t"))
    below = Window.partitionBy("team").orderBy("minutes_played").rowsBetween(Window.unboundedPreceding, -1)
    expected = counts.withColumn("t_below", F.coalesce(F.sum("t").over(below), F.lit(0)))
    assert _rows(R.value_counts_below(counts, ["team"], "minutes_played", ["t"])) == _rows(expected)


def test_empty_table(spark):
    none = spark.createDataFrame([], "id long, g string, v double")
    assert R.with_percent_ranks(none, "id", ["v"], ["g"]).count() == 0
    assert R.with_rank_desc(none, "v", "r").count() == 0
    assert R.top_k_with_ties(none, "v", 3).count() == 0


def test_top_k_keeps_ties_and_leaves_out_missing_values(spark):
    rows = spark.createDataFrame([(1, 5.0), (2, 4.0), (3, 4.0), (4, 3.0), (5, None)], "id long, v double")
    assert _rows(R.top_k_with_ties(rows, "v", 2, "r")) == [(1, 5.0, 1), (2, 4.0, 2), (3, 4.0, 2)]
    assert _rows(R.top_k_with_ties(rows, "v", 9).select("id")) == [(1,), (2,), (3,), (4,)]
