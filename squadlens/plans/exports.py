"""Exports of whole analysis results for spreadsheets and dashboards."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadlens.plans import workload
from squadlens.session import scratch_path
from squadlens.sources.files import export_text, read_text

ANALYSES = {
    "workload_intensity": workload.workload_intensity,
    "risk_score_by_position": workload.risk_score_by_position,
    "team_workload": workload.team_workload,
    "quick_risk": workload.quick_risk,
    "quick_risk_bands": workload.quick_risk_bands,
}


def describe_export(back: DataFrame, name: str) -> DataFrame:
    """One row with the size of an export as read back."""
    nulls = sum((F.count_if(F.col(f"`{x}`").isNull()) for x in back.columns), F.lit(0))
    return back.agg(F.lit(name).alias("analysis"), F.count(F.lit(1)).alias("n_rows"),
                    F.lit(len(back.columns)).alias("n_columns"), nulls.cast("long").alias("null_values"))


def export_analysis(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the analyses and export each result in full; one row for each export.

    Each result lies as comma-separated text in a folder of its name under ``out_dir``,
    in place of an earlier export; the risk bands also as JSON.
    """
    base = (out_dir or scratch_path(spark, "exports")).rstrip("/")
    rows = []
    for name, job in ANALYSES.items():
        result = job(spark, data_dir)
        export_text(result, f"{base}/{name}")
        rows.append(describe_export(read_text(spark, f"{base}/{name}", result.schema), name))
    bands = workload.quick_risk_bands(spark, data_dir)
    bands.write.mode("overwrite").json(f"{base}/quick_risk_bands_json")
    return reduce(DataFrame.unionByName, rows)
