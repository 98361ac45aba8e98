"""A random order for a whole corpus, cut into shards of equal length.

The shuffle takes two passes. The first scatters records evenly into buckets that fit a
task's memory, by a seeded hash. The second shuffles each bucket with Fisher and Yates'
method, which Spark's ``shuffle`` function uses, and writes it. Buckets in a row are then
one random order of all records, so shards are cuts of that order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squadlens.llm.tables import load, text_of
from squadlens.session import scratch_path

SHARDS = 8
BUCKET_BYTES = 32 << 20
#: What a record takes in memory besides its text.
RECORD_BYTES = 200
MAX_BROADCAST_BUCKETS = 500_000


def write_shuffled(docs: DataFrame, path: str, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> None:
    """Write the rows of ``docs`` to ``path`` in a random order that ``seed`` decides.

    The Parquet table has a row per record: ``bucket``, ``position`` (from 0 in each
    bucket) and the record with all its columns as ``document``. No row is lost or merged:
    missing texts, missing ids and repeated rows keep their rows, and copies of one row
    scatter like others as far as they lie in different partitions of the input. An empty
    table gives an empty one. The same seed gives the same order for the same partitions
    of the input. Make ``bucket_bytes`` as large as a task's memory allows when the corpus
    has many terabytes, to keep the number of buckets low.
    """
    size = docs.agg(F.sum(F.octet_length(text_of()) + F.lit(RECORD_BYTES))).first()[0] or 0
    buckets = int(size // bucket_bytes + 1)
    scattered = docs.select(
        F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id"), F.spark_partition_id()), F.lit(buckets)).cast("int").alias("bucket"),
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    # Partition i holds bucket i, in a fixed order before the shuffle: a task that runs again
    # gives the same rows at the same places.
    scattered.repartitionById(buckets, "bucket") \
        .sortWithinPartitions("bucket", "document.doc_id", F.xxhash64("document.text")) \
        .groupBy("bucket").agg(F.collect_list("document").alias("documents")) \
        .select("bucket", F.posexplode(F.shuffle("documents", seed)).alias("position", "document")) \
        .write.parquet(path)


def read_shards(spark: SparkSession, path: str, shards: int = SHARDS) -> DataFrame:
    """What ``write_shuffled`` wrote, as ``shard`` (from 0), ``slot`` (gapless from 0 in each
    shard) and ``document``. The lengths of any two shards differ by one row at most."""
    stored = spark.read.parquet(path)
    # One row per bucket, so the running sum is over far fewer rows than there are records.
    before = F.sum("rows").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    sizes = stored.groupBy("bucket").agg(F.count(F.lit(1)).alias("rows"))
    starts = sizes.select("bucket", F.coalesce(before, F.lit(0)).alias("before"),
                          F.sum("rows").over(Window.partitionBy()).alias("total"))
    if (stored.agg(F.max("bucket")).first()[0] or 0) < MAX_BROADCAST_BUCKETS:
        starts = F.broadcast(starts)
    placed = stored.join(starts, "bucket").withColumn("at", F.col("before") + F.col("position")) \
        .withColumn("shard", F.expr(f"at * {shards} div total").cast("int"))
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return placed.select("shard", (F.col("at") - first).alias("slot"), "document")


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle the documents into eight shards of equal length and tell where each one is."""
    path = scratch_path(spark, "shuffled-documents")
    write_shuffled(load(spark, folder, "documents"), path)
    text = text_of("document.text")
    return read_shards(spark, path).select(
        "document.doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
