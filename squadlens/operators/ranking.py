"""Exact ranks, percent ranks, cumulative counts and quantiles at scale.

A native ``Window.partitionBy(g).orderBy(v)`` sorts every row of a group inside one
task. Positions are few and one may hold a third of all rows; a global window has a
single group. Here the same exact numbers come from a plan whose every step is spread
over many tasks, and which is the same for every size of input:

1. count rows per ``(group, value)``;
2. sort these counts into ranges of about equal size, over all groups at once;
3. running sums inside each range, and one total for each range and group;
4. ``rows below v = totals of earlier ranges + running sum before v``.

Ties share a value; NULL values sort last (ascending) and tie with each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squadlens.session import stored


def join_null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``cols`` where NULL matches NULL; keeps one copy of the key columns."""
    cols = list(cols)
    if not cols:
        raise ValueError("join_null_safe needs at least one key column")
    renamed = right
    for col in cols:
        renamed = renamed.withColumnRenamed(col, f"__r_{col}")
    cond = None
    for col in cols:
        term = left[col].eqNullSafe(renamed[f"__r_{col}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"__r_{col}" for col in cols])


def _cumulated(counts: DataFrame, group_cols: Sequence[str], value_col: str, sum_cols: Sequence[str]) -> DataFrame:
    """For one row per ``(group, value)``, add for every ``s`` in ``sum_cols``: ``s_below``
    (its sum over smaller values; NULL for a NULL value), ``s_valued`` (over all non-NULL
    values of the group) and ``s_all`` (over the whole group)."""
    keys, v = [*group_cols, "__range"], F.col(value_col)
    # The number of a range must not change between the two uses below, so it is written.
    ranged = stored(counts.repartitionByRange(*group_cols, value_col)
                    .withColumn("__range", F.spark_partition_id()), "ranked-values")
    valued = {s: F.when(v.isNotNull(), F.col(s)) for s in sum_cols}
    totals = ranged.groupBy(*keys).agg(*[F.sum(s).alias(f"__all_{s}") for s in sum_cols],
                                       *[F.sum(valued[s]).alias(f"__valued_{s}") for s in sum_cols])
    group = Window.partitionBy(*group_cols)
    before = group.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, *[F.coalesce(F.sum(f"__valued_{s}").over(before), F.lit(0)).alias(f"__before_{s}") for s in sum_cols],
        *[F.coalesce(F.sum(f"__{kind}_{s}").over(group), F.lit(0)).alias(f"{s}_{kind}")
          for s in sum_cols for kind in ("valued", "all")])
    inside = Window.partitionBy(*keys).orderBy(value_col).rowsBetween(Window.unboundedPreceding, -1)
    running = ranged.select("*", *[F.coalesce(F.sum(valued[s]).over(inside), F.lit(0)).alias(f"__inside_{s}")
                                   for s in sum_cols])
    return join_null_safe(running, offsets, keys).select(
        *counts.columns,
        *[F.when(v.isNotNull(), F.col(f"__before_{s}") + F.col(f"__inside_{s}")).alias(f"{s}_below") for s in sum_cols],
        *[f"{s}_{kind}" for s in sum_cols for kind in ("valued", "all")])


def value_counts_below(counts: DataFrame, group_cols: Sequence[str], value_col: str,
                       sum_cols: Sequence[str]) -> DataFrame:
    """For a table with one row per ``(group, value)``, add ``<s>_below`` for every ``s``
    in ``sum_cols``: the sum of ``s`` over the group's rows whose value is strictly
    smaller (NULL for a NULL value). Exact; no step sorts a whole group in one task.
    """
    return _cumulated(counts, group_cols, value_col, sum_cols) \
        .select(*counts.columns, *[f"{s}_below" for s in sum_cols])


def value_ranks(rows: DataFrame, group_cols: Sequence[str], value_col: str = "value") -> DataFrame:
    """One row per ``(group, distinct value)`` of ``rows`` (NULL included) with
    ``below`` (rows strictly below, NULL last), ``ties`` (rows equal), ``n`` (group rows)
    and ``n_valued`` (non-NULL group rows)."""
    counts = rows.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("ties"))
    return _cumulated(counts, group_cols, value_col, ["ties"]).select(
        *group_cols, value_col, "ties", F.col("ties_all").alias("n"), F.col("ties_valued").alias("n_valued"),
        F.coalesce("ties_below", "ties_valued").alias("below"))


def with_percent_ranks(df: DataFrame, key: str, metrics: Sequence[str], group_cols: Sequence[str] = (),
                       suffix: str = "_pct") -> DataFrame:
    """Add ``<metric><suffix>`` = percent rank within ``group_cols``, ascending, NULLs last:
    (rows strictly below) / (group rows - 1), 0 for a one-row group.

    All metrics share one pass: rows are unpivoted to ``(key, group, metric, value)``,
    ranked per distinct value, and pivoted back by conditional aggregation on ``key``.
    ``key`` must be unique in ``df`` and never NULL.
    """
    df = stored(df, "rows-to-rank")
    narrow = df.select(key, *group_cols, *[F.col(m).cast("double").alias(m) for m in metrics])
    long = narrow.unpivot([key, *group_cols], list(metrics), "__metric", "__value")
    value = [*group_cols, "__metric", "__value"]
    ranks = value_ranks(long.drop(key), value[:-1], "__value").select(
        *value, F.when(F.col("n") <= 1, F.lit(0.0)).otherwise(F.col("below") / (F.col("n") - 1)).alias("__pct"))
    wide = join_null_safe(long, ranks, value).groupBy(key).agg(
        *[F.max(F.when(F.col("__metric") == m, F.col("__pct"))).alias(f"{m}{suffix}") for m in metrics])
    return df.join(wide, key).select(*df.columns, *[f"{m}{suffix}" for m in metrics])


def with_rank_desc(df: DataFrame, metric: str, rank_col: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``rank_col`` = 1 + rows of the same group with a strictly higher ``metric``.
    Rows without a value rank after every valued row and tie with each other."""
    df = stored(df.withColumn("__value", F.col(metric).cast("double")), "rows-to-rank")
    value = [*group_cols, "__value"]
    rank = F.when(F.col("__value").isNull(), F.col("n_valued") + 1) \
        .otherwise(F.col("n_valued") - F.col("below") - F.col("ties") + 1)
    ranks = value_ranks(df.select(*value), group_cols, "__value").select(*value, rank.cast("int").alias(rank_col))
    return join_null_safe(df, ranks, value).drop("__value")


def top_k_with_ties(df: DataFrame, metric: str, k: int, rank_col: str = "__rank") -> DataFrame:
    """Rows whose ``metric`` is at least the k-th highest value (ties at the edge kept);
    rows without a value are left out. A ``rank_col`` that is named is kept.

    Spark limits each task to its own k best rows (and ties) before the one ordered
    window sees them, so the window's input does not grow with the table.
    """
    best = df.filter(F.col(metric).isNotNull()) \
        .withColumn(rank_col, F.rank().over(Window.orderBy(F.desc(metric)))).filter(F.col(rank_col) <= k)
    return best.drop("__rank")


def exact_quantiles(rows: DataFrame, group_cols: Sequence[str], value_col: str,
                    probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Linearly interpolated quantiles (like SQL ``percentile_cont``) of non-NULL
    ``value_col`` per group, one column per name. Distributed: only the two order
    statistics around each requested position are located, from cumulative counts.
    """
    ranks = value_ranks(rows.filter(F.col(value_col).isNotNull()), group_cols, value_col)

    def at(place: F.Column) -> F.Column:
        """The value in a place of the sorted group, counted from 0."""
        return F.max(F.when((F.col("below") <= place) & (place < F.col("below") + F.col("ties")), F.col(value_col)))

    quantiles = []
    for p, name in zip(probs, names):
        place = F.lit(float(p)) * (F.col("n") - 1)
        low, high = at(F.floor(place)), at(F.ceil(place))
        quantiles.append((low + (high - low) * F.max(place - F.floor(place))).alias(name))
    return ranks.groupBy(*group_cols).agg(*quantiles)
