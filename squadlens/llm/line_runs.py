"""Removal of lines that many documents repeat, over levelled sorted runs of line hashes.

Each batch of documents is anti-joined with the sorted runs of earlier batches: lines that
no run holds are new, all others only add to the count of a line that a run holds already.
Both are written as one sorted run (line hash, number of documents, largest document id,
whether an earlier run holds the line). When ``fan_in`` runs stand on a level they are merged
into one run of the next level, so that n batches leave about log(n) runs to look at.
Documents are cleaned by merging their lines against the runs and dropping those that the
runs mark as repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squadlens.llm.tables import load, text_of
from squadlens.session import scratch_path, shuffle_files_dropped

ASCII_SPACE = " \t\n\u000b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_LENGTH = 20
MIN_DOCUMENTS = 3


def lines_of(text: Column) -> Column:
    """The lines of a text; an empty or missing text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """A line without ASCII white space at its ends and with A-Z in lower case."""
    trimmed = F.trim(line, F.lit(ASCII_SPACE))
    ascii_only = F.octet_length(trimmed) == F.char_length(trimmed)
    return F.when(ascii_only, F.lower(trimmed)).otherwise(F.translate(trimmed, UPPER, LOWER))


def _hashes(key: Column) -> list[Column]:
    # Two independent 64-bit hashes: one alone would collide among trillions of lines.
    return [F.xxhash64(key).alias("line_a"), F.xxhash64(F.lit(1), key).alias("line_b")]


def _merge(runs: DataFrame) -> DataFrame:
    return runs.groupBy("line_a", "line_b").agg(F.sum("documents").alias("documents"),
                                                F.max("keeper").alias("keeper"),
                                                F.bool_and("known").alias("known"))


class LineRuns:
    """Levelled runs of line hashes in the shared checkpoint folder."""

    def __init__(self, spark: SparkSession, min_length: int = MIN_LENGTH, fan_in: int = 4):
        self.spark, self.min_length, self.fan_in = spark, min_length, fan_in
        self.levels: list[list[str]] = []

    def add(self, docs: DataFrame) -> None:
        """Add one batch of documents (``doc_id``, ``text``) as a run.

        Over all runs, every line is new (not ``known``) exactly once.
        """
        keys = F.array_distinct(F.transform(lines_of(F.col("text")), line_key))
        run = docs.select(F.col("doc_id").alias("keeper"), F.explode(keys).alias("key")) \
            .where(F.char_length("key") >= self.min_length) \
            .select(*_hashes(F.col("key")), "keeper") \
            .groupBy("line_a", "line_b").agg(F.count(F.lit(1)).alias("documents"), F.max("keeper").alias("keeper"))
        if self.levels:
            held = self._read().where(~F.col("known")).select("line_a", "line_b", F.lit(True).alias("held"))
            run = run.join(held, ["line_a", "line_b"], "left")
        else:
            run = run.withColumn("held", F.lit(False))
        self._store(run.select("line_a", "line_b", "documents", "keeper",
                               F.coalesce("held", F.lit(False)).alias("known")), 0)

    def _read(self) -> DataFrame:
        return self.spark.read.parquet(*[path for level in self.levels for path in level])

    def _store(self, run: DataFrame, level: int) -> None:
        path = scratch_path(self.spark, f"line-run-{level}")
        with shuffle_files_dropped(self.spark):
            run.sortWithinPartitions("known", "line_a", "line_b").write.parquet(path)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)
        if len(self.levels[level]) == self.fan_in:
            full, self.levels[level] = self.levels[level], []
            self._store(_merge(self.spark.read.parquet(*full)), level + 1)

    def repeated(self, min_documents: int) -> DataFrame:
        """Lines found in at least ``min_documents`` documents, with the largest id."""
        if not self.levels:
            raise ValueError("no batch has been added")
        runs = self._read() if sum(map(len, self.levels)) == 1 else _merge(self._read())
        return runs.where(F.col("documents") >= min_documents).drop("known")


def drop_repeated_lines(docs: DataFrame, runs: LineRuns, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Drop the lines of ``docs`` that the runs hold for ``min_documents`` documents or
    more, except in the document with the largest id that holds them.

    Returns the columns of ``docs`` with ``text`` cleaned, and ``n_lines`` (before) and
    ``n_dropped``, which replace columns of these names. A missing text becomes an empty
    one. Rows that share a ``doc_id`` count as documents of their own and keep or lose a
    line together; rows without a ``doc_id`` count, but lose nothing.
    """
    row = [F.col("doc_id").alias("__id"), F.xxhash64(text_of()).alias("__text")]
    placed = docs.select(*row, F.posexplode(lines_of(F.col("text"))).alias("__at", "__line")) \
        .select("__id", "__text", "__at", line_key(F.col("__line")).alias("__key")) \
        .where(F.char_length("__key") >= runs.min_length) \
        .select("__id", "__text", "__at", *_hashes(F.col("__key")))
    cuts = placed.join(runs.repeated(min_documents), ["line_a", "line_b"]) \
        .where(F.col("__id") < F.col("keeper")) \
        .groupBy("__id", "__text").agg(F.array_sort(F.collect_set("__at")).alias("__cuts"))
    lines = lines_of(F.col("text"))
    # What stays are the stretches between two dropped lines.
    starts = F.concat(F.array(F.lit(0)), F.transform("__cuts", lambda at: at + 1))
    ends = F.concat(F.col("__cuts"), F.array(F.size(lines)))
    stretches = F.zip_with(starts, ends, lambda a, b: F.slice(F.col("__lines"), a + 1, b - a))
    joined = docs.join(cuts, (F.col("doc_id") == F.col("__id")) & (F.xxhash64(text_of()) == F.col("__text")), "left")
    cleaned = joined.withColumn("__lines", lines).withColumns({
        "text": F.when(F.col("__cuts").isNull(), text_of())
        .otherwise(F.array_join(F.flatten(stretches), "\n")),
        "n_lines": F.size("__lines").cast("long"),
        "n_dropped": F.coalesce(F.size("__cuts"), F.lit(0)).cast("long"),
    })
    return cleaned.drop("__id", "__text", "__cuts", "__lines")


def clean_corpus_lines(docs: DataFrame, batches: int = 4, min_length: int = MIN_LENGTH,
                       min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Index a stored corpus in ``batches`` and drop its repeated lines
    (see ``drop_repeated_lines``)."""
    runs = LineRuns(docs.sparkSession, min_length)
    share = F.pmod(F.xxhash64("doc_id"), F.lit(batches))
    for batch in range(batches):
        runs.add(docs.where(share == batch))
    return drop_repeated_lines(docs, runs, min_documents)


def repeated_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines before and after cleaning per document, with a digest of the cleaned text."""
    docs = load(spark, folder, "documents").select("doc_id", "text")
    return clean_corpus_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
