"""Loading season statistics from the text files in which leagues deliver them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as TY

from squadlens.session import scratch_path, stored
from squadlens.sources import tables as T
from squadlens.sources.files import read_delimited


def load_stats_folder(spark: SparkSession, folder: str, schema: TY.StructType, out_dir: str | None = None) -> DataFrame:
    """Load the files under ``folder/comp=<league>/`` and account for every row.

    Usable rows are written with their types as ``stat_extract.parquet`` under ``out_dir``,
    all others as ``rejected.parquet`` with file, original text and reason. Returns one row per
    file that has rows: rows read, and rows, players and minutes as found in what was written.
    """
    base = out_dir or scratch_path(spark, "stats-files")
    lines = stored(read_delimited(spark, folder, schema), "stats-lines") \
        .withColumn("source", F.col("comp").cast("string")).drop("comp")
    loaded, rejected = T.table_path(base, T.STAT_EXTRACT), T.table_path(base, "rejected")
    origin = ["source", "file", "encoding"]
    lines.where(F.col("reason").isNull()).select(*origin, "record.*").write.mode("errorifexists").parquet(loaded)
    lines.where(F.col("reason").isNotNull()).select(*origin, "text", "reason").write.mode("errorifexists").parquet(rejected)
    counts = [
        lines.groupBy(*origin).agg(F.count(F.lit(1)).alias("rows_read")),
        spark.read.parquet(loaded).groupBy(*origin).agg(
            F.count(F.lit(1)).alias("rows_loaded"), F.count_distinct("player").alias("players"), F.sum("min").alias("minutes")),
        spark.read.parquet(rejected).groupBy(*origin).agg(F.count(F.lit(1)).alias("rows_rejected")),
    ]
    stacked = counts[0].unionByName(counts[1], allowMissingColumns=True).unionByName(counts[2], allowMissingColumns=True)
    return stacked.groupBy(*origin).agg(*[
        F.coalesce(F.sum(x), F.lit(0)).alias(x)
        for x in ("rows_read", "rows_loaded", "rows_rejected", "players", "minutes")]) \
        .drop("file").withColumnRenamed("source", "comp")
