"""Data-quality audits of the raw extract and the stored tables.

Every audit is one or two grouped aggregations over the whole table; results are
small (one row per name, column or check), but the counting itself is distributed.
Nothing is collected to the driver except table schemas, which are metadata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as TY

from squadlens.functions.scoring import c
from squadlens.operators.ranking import exact_quantiles
from squadlens.operators.scalars import with_scalars
from squadlens.plans.ingest import STAT_SOURCES, ingest_season_stats_frame
from squadlens.sources import tables as T

# ---------------------------------------------------------------------------
# Duplicates in the raw extract
# ---------------------------------------------------------------------------


def duplicate_audit_frame(raw: DataFrame, key: str = "player", club: str = "squad") -> DataFrame:
    """Names on more than one row of the raw extract, with row count and sorted clubs.

    Names are compared exactly as given (case and padding matter). Exact repeats count
    as rows. The club list per name is bounded by the number of clubs.
    """
    grouped = raw.groupBy(c(key).alias("player_name")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set(club)).alias("clubs"))
    return grouped.filter(c("rows") > 1).select(
        "player_name", "rows", F.size("clubs").cast("long").alias("n_clubs"), "clubs")


def duplicate_player_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player names that occur on several rows of the raw statistics extract."""
    return duplicate_audit_frame(T.load(spark, data_dir, T.STAT_EXTRACT))


def dedup_reconciliation_frame(before: DataFrame, after: DataFrame, before_key: str = "player",
                               after_key: str = "player_name") -> DataFrame:
    """Rows and distinct names before and after merging transferred players' rows."""
    b = before.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(before_key).alias("distinct_names"))
    a = after.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(after_key).alias("distinct_names"))
    return b.select(F.lit("before").alias("stage"), "rows", "distinct_names").unionByName(
        a.select(F.lit("after").alias("stage"), "rows", "distinct_names"))


def dedup_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and distinct-name counts of the raw extract before and after the transfer merge."""
    raw = T.load(spark, data_dir, T.STAT_EXTRACT)
    return dedup_reconciliation_frame(raw, ingest_season_stats_frame(raw))


# ---------------------------------------------------------------------------
# Schema contract
# ---------------------------------------------------------------------------

STORED_AUDIT_TABLES = [T.PLAYERS, T.PERFORMANCE, T.EVENTS, T.SUMMARY]

# A declared type is met by these stored types: Parquet files written without a time
# zone read back as timestamp_ntz, which is the same wall-clock timestamp.
COMPATIBLE_TYPES = {"timestamp": {"timestamp", "timestamp_ntz"}}


def _type_ok(expected: str, actual: str) -> bool:
    return actual in COMPATIBLE_TYPES.get(expected, {expected})


def schema_audit_frame(spark: SparkSession, tables: dict[str, DataFrame],
                       contracts: dict[str, list[tuple[str, str]]] | None = None) -> DataFrame:
    """One row per table and column found in the contract or the data.

    ``status`` is ok, missing, extra or type_mismatch. Non-null counts of all present
    columns come from one aggregation per table; the contract rows themselves are
    metadata, built from the declared schema.
    """
    contracts = contracts or T.TABLE_CONTRACTS
    meta_schema = TY.StructType([
        TY.StructField("table_name", TY.StringType()), TY.StructField("column_name", TY.StringType()),
        TY.StructField("expected_type", TY.StringType()), TY.StructField("actual_type", TY.StringType()),
        TY.StructField("status", TY.StringType()), TY.StructField("ord", TY.IntegerType())])
    out = None
    for name, df in tables.items():
        expected = dict(contracts.get(name, []))
        actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        meta = []
        for i, col in enumerate(list(expected) + [x for x in actual if x not in expected]):
            exp, act = expected.get(col), actual.get(col)
            if act is None:
                status = "missing"
            elif exp is None:
                status = "extra"
            elif not _type_ok(exp, act):
                status = "type_mismatch"
            else:
                status = "ok"
            meta.append((name, col, exp, act, status, i))
        present = [x for x in actual]
        counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                        *[F.count(F.col(f"`{x}`")).alias(f"__nn_{i}") for i, x in enumerate(present)])
        long = counts.select("__rows", F.explode(F.array(*[
            F.struct(F.lit(x).alias("column_name"), F.col(f"__nn_{i}").alias("non_null"))
            for i, x in enumerate(present)])).alias("__e")).select(
            c("__rows").alias("rows"), "__e.column_name", "__e.non_null")
        meta_df = spark.createDataFrame(meta, meta_schema)
        rows = counts.select(c("__rows").alias("table_rows"))
        joined = with_scalars(meta_df.join(F.broadcast(long.drop("rows")), "column_name", "left"), rows)
        part = joined.select("table_name", "column_name", "expected_type", "actual_type", "status",
                             "non_null", c("table_rows").alias("rows"), "ord")
        out = part if out is None else out.unionByName(part)
    return out.orderBy("table_name", "ord").drop("ord")


def schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each stored table against its declared column contract."""
    return schema_audit_frame(spark, {t: T.load(spark, data_dir, t) for t in STORED_AUDIT_TABLES})


# ---------------------------------------------------------------------------
# Overflow against declared sizes
# ---------------------------------------------------------------------------

# Declared text sizes of the stored identity columns, by raw extract column.
TEXT_LIMITS = [("player", "varchar(100)", 100), ("nation", "varchar(50)", 50), ("pos", "varchar(10)", 10),
               ("squad", "varchar(50)", 50), ("comp", "varchar(50)", 50)]
INT_IDENTITY = [("age", "int"), ("born", "int")]


def overflow_profile_frame(raw: DataFrame) -> DataFrame:
    """Longest value and the count of values that would not fit the stored type, per
    mapped raw column. Numbers are measured in digits before the point; a number
    overflows when, rounded to the declared scale, it does not fit the declared type.
    One aggregation over the extract computes every column's figures."""
    types = dict(T.PERFORMANCE_STATS)
    specs = []
    for col, declared, limit in TEXT_LIMITS:
        length = F.length(c(col))
        specs.append((col, declared, length, c(col).isNotNull() & (length > limit)))
    numeric = INT_IDENTITY + [(raw_col, types[stored]) for stored, raw_col in STAT_SOURCES]
    for col, declared in numeric:
        value = c(col).cast("double")
        digits = F.length(F.floor(F.abs(value)).cast("decimal(38,0)").cast("string"))
        scale = int(declared.split(",")[1].rstrip(")")) if declared.startswith("decimal") else 0
        fits = F.bround(value, scale).try_cast(declared).isNotNull()
        specs.append((col, declared, digits, value.isNotNull() & ~fits))
    aggs = []
    for i, (_, _, length, bad) in enumerate(specs):
        aggs += [F.max(length).alias(f"__len_{i}"), F.count_if(bad).alias(f"__bad_{i}")]
    wide = raw.agg(*aggs)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(col).alias("column_name"), F.lit(declared).alias("declared_type"),
                 c(f"__len_{i}").cast("int").alias("max_length"), c(f"__bad_{i}").alias("overflow_rows"))
        for i, (col, declared, _, _) in enumerate(specs)])).alias("__e")).select("__e.*")


def overflow_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of the raw extract that would overflow the stored column sizes."""
    return overflow_profile_frame(T.load(spark, data_dir, T.STAT_EXTRACT))


# ---------------------------------------------------------------------------
# Keys and references
# ---------------------------------------------------------------------------


def _pk_violations(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key is NULL or shared with another row (every such row counts)."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.coalesce(F.sum(F.when(c(key).isNull() | (c("n") > 1), c("n"))), F.lit(0))
                       .cast("long").alias("violations"))


def _fk_violations(df: DataFrame, key: str, parent_keys: DataFrame) -> DataFrame:
    """Rows whose reference is NULL or names no parent row."""
    missing = df.select(key).join(parent_keys, key, "left_anti")
    return missing.agg(F.count(F.lit(1)).alias("violations"))


def constraint_audit_frame(players: DataFrame, performance: DataFrame, events: DataFrame,
                           summary: DataFrame) -> DataFrame:
    """Counts of primary-key, not-null and foreign-key violations across the stored tables."""
    parents = players.select("player_id").filter(c("player_id").isNotNull()).distinct()
    checks = [
        ("players_pk", _pk_violations(players, "player_id")),
        ("players_name_null", players.agg(F.count_if(c("player_name").isNull()).alias("violations"))),
        ("performance_pk", _pk_violations(performance, "performance_id")),
        ("performance_player_fk", _fk_violations(performance, "player_id", parents)),
        ("events_pk", _pk_violations(events, "injury_id")),
        ("events_player_fk", _fk_violations(events, "player_id", parents)),
        ("summary_pk", _pk_violations(summary, "player_id")),
        ("summary_player_fk", _fk_violations(summary, "player_id", parents)),
    ]
    out = None
    for name, df in checks:
        part = df.select(F.lit(name).alias("check_name"), c("violations").cast("long").alias("violations"))
        out = part if out is None else out.unionByName(part)
    return out


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, not-null and reference violations across the stored tables."""
    return constraint_audit_frame(*[T.load(spark, data_dir, t) for t in STORED_AUDIT_TABLES])


# ---------------------------------------------------------------------------
# Numeric profile
# ---------------------------------------------------------------------------

NUMERIC_TYPES = (TY.ByteType, TY.ShortType, TY.IntegerType, TY.LongType, TY.FloatType, TY.DoubleType,
                 TY.DecimalType)


def _profile_columns(df: DataFrame) -> list[tuple[str, F.Column]]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, NUMERIC_TYPES):
            cols.append((f.name, c(f.name).cast("double")))
        elif isinstance(f.dataType, TY.DateType):
            cols.append((f.name, F.unix_date(c(f.name)).cast("double")))
    return cols


def table_profile_frame(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and numeric or date column: rows, non-null count, mean, sample
    deviation, minimum, exact interpolated quartiles and maximum (dates as days since
    1970-01-01).

    Columns are unpivoted to (column, value) inside the scan stage and reduced by one
    grouped aggregation, which combines map-side to one row per column and task.
    Quartiles are exact and come from cumulative counts, so no column's values gather
    in one task.
    """
    out = None
    for name, df in tables.items():
        cols = _profile_columns(df)
        long = df.select(*[expr.alias(col) for col, expr in cols]) \
            .unpivot([], [col for col, _ in cols], "column_name", "value")
        moments = [F.count(F.lit(1)).alias("rows"), F.count("value").alias("non_null"),
                   F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"),
                   F.min("value").alias("min"), F.max("value").alias("max")]
        quart = exact_quantiles(long, ["column_name"], "value", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
        stats = long.groupBy("column_name").agg(*moments).join(quart, "column_name", "left")
        part = stats.select(F.lit(name).alias("table_name"), "column_name", "rows", "non_null", "mean", "stddev",
                            "min", "q1", "median", "q3", "max")
        out = part if out is None else out.unionByName(part)
    return out


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric and date profile of the performance and injury event tables."""
    return table_profile_frame({t: T.load(spark, data_dir, t) for t in (T.PERFORMANCE, T.EVENTS)})
