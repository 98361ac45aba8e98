"""File sources and sinks: delimited extracts, stacked batches, partitioned and
lossless text exports."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as TY

from squadlens.session import stored


def read_delimited(spark: SparkSession, path: str, schema: TY.StructType, sep: str = ";") -> DataFrame:
    """Read delimited text files of mixed encoding and lose no line.

    A file whose bytes are all valid UTF-8 is read as such, any other as Latin-1. A record is
    one line; text may stand in quotes, and an unquoted empty field is a missing value. Each
    line but the header gives a row with its ``file``, ``encoding``, ``text`` as decoded,
    ``record`` with the columns of ``schema``, and ``reason``: why the line cannot be used, or
    null. All lines of a file without the expected header are unusable. Folders named
    ``column=value`` add that column.
    """
    lines = spark.read.text(path, lineSep="\n").withColumn("file", F.col("_metadata.file_path"))
    header = F.translate("value", '"\r\ufeff', "") == sep.join(schema.names)
    # As a stored table its size is known, so that Spark broadcasts it only while it is small.
    files = stored(lines.groupBy("file").agg(F.bool_and(F.is_valid_utf8("value")).alias("utf8"),
                                             F.bool_or(header).alias("headed")), "text-files")
    text = F.when(F.col("utf8"), F.col("value")).otherwise(F.decode(F.col("value").cast("binary"), "ISO-8859-1"))
    names = TY.StructType([TY.StructField(x, TY.StringType()) for x in [*schema.names, "__damaged"]])
    fields = F.from_csv("text", names.simpleString()[len("struct<"):-1].replace(":", " "), {
        **{k: str(v).lower() for k, v in _TEXT_FORMAT.items() if k != "header"}, "sep": sep, "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": "__damaged", "nullValue": uuid.uuid4().hex, "emptyValue": ""})
    split = lines.where(~header).join(files, "file") \
        .withColumn("text", F.rtrim(text, F.lit("\r"))).withColumn("fields", fields)
    field = {f.name: F.col("fields").getField(f.name) for f in schema}
    misfits = [F.when(field[f.name].isNotNull() & field[f.name].try_cast(f.dataType).isNull(),
                      F.concat(F.lit(f"{f.name} is not {f.dataType.simpleString()}: "), field[f.name]))
               for f in schema if not isinstance(f.dataType, TY.StringType)]
    reason = F.coalesce(F.when(~F.col("headed"), "unexpected header"),
                        F.when(F.col("fields").isNull() | F.col("fields.__damaged").isNotNull(), "wrong number of fields"),
                        *misfits)
    record = F.struct(*[field[f.name].try_cast(f.dataType).alias(f.name) for f in schema])
    return split.select(*[x for x in lines.columns if x != "value"],
                        F.when(F.col("utf8"), "utf-8").otherwise("latin-1").alias("encoding"),
                        "text", reason.alias("reason"), record.alias("record"))


def stack_extracts(extracts: Sequence[DataFrame], tags: Sequence[dict] | None = None) -> DataFrame:
    """Stack per-league or per-batch extracts by column name; missing columns become
    NULL, and optional per-extract tags (e.g. league, extract date) are added as literals."""
    out = None
    for i, df in enumerate(extracts):
        if tags is not None:
            df = df.withColumns({k: F.lit(v) for k, v in tags[i].items()})
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    if out is None:
        raise ValueError("no extracts to stack")
    return out


def write_partitioned(df: DataFrame, path: str, column: str, mode: str = "overwrite") -> None:
    """Write a table partitioned by ``column`` so readers prune by it."""
    df.write.mode(mode).partitionBy(column).parquet(path)


# Every field as it is: outer spaces stay, quotes are doubled, a missing value is an empty
# field and an empty text a pair of quotes.
_TEXT_FORMAT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
_NESTED = (TY.ArrayType, TY.MapType, TY.StructType)


def export_text(df: DataFrame, path: str) -> None:
    """Replace what ``path`` holds by ``df`` as comma-separated text with a header, also when
    there are no rows. Lists and other nested values are written as JSON."""
    values = [F.to_json(F.col(f"`{f.name}`"), {"ignoreNullFields": "false"}) if isinstance(f.dataType, _NESTED)
              else F.col(f"`{f.name}`").cast("string") for f in df.schema]
    df.select(*[v.alias(f.name) for v, f in zip(values, df.schema)]) \
        .write.mode("overwrite").options(**_TEXT_FORMAT, nullValue="", emptyValue='""').csv(path)


def read_text(spark: SparkSession, path: str, schema: TY.StructType) -> DataFrame:
    """Read an export back with its former column types; the rows equal those exported."""
    text = TY.StructType([TY.StructField(f.name, TY.StringType()) for f in schema])
    # A missing value is told apart by its lack of quotes; no text may stand for it as well.
    rows = spark.read.schema(text).options(**_TEXT_FORMAT, multiLine=True, nullValue=uuid.uuid4().hex, emptyValue="").csv(path)
    return rows.select(*[(F.from_json(F.col(f"`{f.name}`"), f.dataType) if isinstance(f.dataType, _NESTED)
                          else F.col(f"`{f.name}`").cast(f.dataType)).alias(f.name) for f in schema])
