"""Benchmark questions leaked into documents, also with other numbers and names.

Texts are brought to a template form: numbers, capitalised words and units after numbers
become typed placeholders. Windows of the template words are joined by hash between
documents and benchmark items. A shared window only counts if its placeholders stand for
the item's values in a consistent way: one value of the item always for the same value in
the document. A question is then caught when its numbers or names were exchanged,
but not when a document merely has sentences of a similar build.

Capitals mark names only where a text is written as usual. So each text also has a second
form, in lower case and with placeholders for numbers and units alone, which finds
questions copied in capitals or in lower case. Either form is enough.

Windows made mostly of placeholders would match by chance, and short questions have no
whole window. For these the words themselves are compared, without regard to capitals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squadlens.llm.tables import bound, load
from squadlens.session import stored

WINDOW = 8
MIN_LITERAL = 4
MIN_COVERED = 0.3
MAX_BROADCAST_WINDOWS = 1_000_000
UNITS = ("mm", "cm", "m", "km", "mg", "g", "kg", "t", "ml", "l", "s", "min", "h", "days", "hours", "minutes",
         "seconds", "miles", "feet", "inches", "percent", "dollars", "euros")
NUMBER, NAME, UNIT = 1, 2, 3


def words_of(text: Column) -> Column:
    """The words of a text, without punctuation."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[^\p{L}\p{N}]+"), "")


def _is_number(word: Column) -> Column:
    return F.ascii(word).between(ord("0"), ord("9"))


def template_codes(words: Column, names: bool = True) -> Column:
    """A number for each word: a placeholder for numbers, for names (words with a capital)
    and for units after numbers, else the word's hash. Without ``names``, capitals make no
    difference."""
    def code(word: Column, i: Column) -> Column:
        small = F.lower(word)
        number = F.when(_is_number(word), F.lit(NUMBER))
        return (number.when(word != small, F.lit(NAME)) if names else number) \
            .when(small.isin(*UNITS) & _is_number(F.get(words, i - 1)), F.lit(UNIT)).otherwise(F.xxhash64(small))

    return F.transform(words, code)


def _is_slot(code: Column) -> Column:
    return code.between(NUMBER, UNIT)


def word_codes(words: Column) -> Column:
    """The hash of each word, whatever its capitals."""
    return F.transform(words, lambda word: F.xxhash64(F.lower(word)))


def window_hashes(text: Column, lengths: list[int]) -> Column:
    """For each word of a text, the hashes of the windows that start there: one for each
    form, and one of the words themselves for each of ``lengths``. Windows at the end are
    shorter."""
    forms = bound(words_of(text), lambda words: F.struct(
        template_codes(words).alias("cased"), template_codes(words, names=False).alias("folded"),
        *[word_codes(words).alias("words")] * bool(lengths)))
    windows = [("cased", WINDOW), ("folded", WINDOW), *[("words", n) for n in lengths]]
    return bound(forms, lambda form: F.transform(form["cased"], lambda _, i: F.array(
        *[F.xxhash64(F.slice(form[name], i + 1, n)) for name, n in windows])))


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_covered: float = MIN_COVERED) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds, with ``doc_id``,
    ``item_id``, ``covered`` (share of the item's words in shared windows) and ``exact``
    (whether all placeholders stand for the item's own values).

    Items of fewer than 8 words, and windows that are mostly placeholders, match only the
    same words; an item of one word is thus in every document with that word. Missing and
    empty texts match nothing. Rows that share a ``doc_id`` are looked at together. Other
    columns are not used.
    """
    items = benchmark.where(F.col("item_id").isNotNull()).select("item_id", words_of(F.col("text")).alias("values"))
    forms = items.select("item_id", "values", F.lit(True).alias("cased"), template_codes(F.col("values")).alias("codes")) \
        .unionByName(items.select("item_id", F.transform("values", F.lower).alias("values"), F.lit(False).alias("cased"),
                                  template_codes(F.col("values"), names=False).alias("codes")))
    literal = F.size(F.filter("window", lambda w: ~_is_slot(w))) >= MIN_LITERAL
    whole = F.size("window") == WINDOW
    parts = forms.where(F.size("codes") > 0) \
        .select("*", F.explode(F.sequence(F.lit(0), F.greatest(F.size("codes") - WINDOW, F.lit(0)))).alias("item_at")) \
        .select("item_id", "cased", "item_at", F.size("codes").alias("item_words"),
                F.slice("codes", F.col("item_at") + 1, WINDOW).alias("window"),
                F.slice("values", F.col("item_at") + 1, WINDOW).alias("item_values")) \
        .withColumn("by_words", ~(whole & literal)).where(~F.col("cased") | ~F.col("by_words")) \
        .withColumn("window", F.when(F.col("by_words"), word_codes(F.col("item_values"))).otherwise(F.col("window"))) \
        .withColumn("hash", F.xxhash64("window"))
    parts = stored(parts, "benchmark-windows")
    known = parts.select("hash").distinct()
    if parts.count() <= MAX_BROADCAST_WINDOWS:
        known = F.broadcast(known)
    lengths = sorted(r[0] for r in parts.where("by_words").select(F.size("window")).distinct().collect())
    hits = docs.where(F.col("doc_id").isNotNull()) \
        .select("doc_id", F.posexplode(window_hashes(F.col("text"), lengths)).alias("doc_at", "hashes")) \
        .select("doc_id", "doc_at", F.explode("hashes").alias("hash")) \
        .join(known, "hash", "left_semi")
    hits = stored(hits, "leak-windows")
    # Only documents with a shared window are read again, for the values in the windows.
    places = hits.groupBy("doc_id").agg(F.collect_set(F.struct("doc_at", "hash")).alias("places"))
    pairs = docs.select("doc_id", "text").join(places, "doc_id") \
        .select("doc_id", words_of(F.col("text")).alias("doc_words"), "places") \
        .select("doc_id", F.explode(F.transform("places", lambda p: F.struct(
            p["hash"].alias("hash"), p["doc_at"].alias("doc_at"),
            F.slice("doc_words", p["doc_at"] + 1, WINDOW).alias("doc_values")))).alias("hit")) \
        .select("doc_id", "hit.*").join(parts, "hash").withColumn("shift", F.col("doc_at") - F.col("item_at")) \
        .withColumn("doc_values", F.when(F.col("cased"), F.col("doc_values"))
                    .otherwise(F.transform("doc_values", F.lower)))
    slots = F.filter(F.zip_with(
        F.col("window"), F.arrays_zip("item_values", "doc_values"),
        lambda w, v: F.when(_is_slot(w), v)), lambda v: v.isNotNull())
    aligned = pairs.groupBy("doc_id", "item_id", "cased", "shift", "item_words").agg(
        F.collect_set("item_at").alias("places"), F.array_distinct(F.flatten(F.collect_set(slots))).alias("slots"))
    consistent = F.size(F.array_distinct("slots.item_values")) == F.size("slots")
    covered = F.size(F.array_distinct(F.flatten(F.transform(
        "places", lambda at: F.sequence(at, F.least(at + WINDOW, F.col("item_words")) - 1))))) / F.col("item_words")
    exact = ~F.exists("slots", lambda s: s["item_values"] != s["doc_values"])
    return aligned.where(consistent).select("doc_id", "item_id", covered.alias("covered"), exact.alias("exact")) \
        .groupBy("doc_id", "item_id").agg(F.max("covered").alias("covered"), F.max("exact").alias("exact")) \
        .where(F.col("covered") >= min_covered)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, paired with the item."""
    return find_leaks(load(spark, folder, "documents").select("doc_id", "text"), load(spark, folder, "benchmark"))
