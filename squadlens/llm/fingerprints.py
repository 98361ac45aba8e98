"""Order MinHash fingerprints: how alike two texts are, word order included.

The k-mers of a text (runs of ``KMER`` words) are numbered by occurrence, so that a
repeated one counts each time. A hash deals them into ``ENTRIES`` groups. In each group
the ``PICKED`` k-mers with the smallest hashes are put in text order and hashed as a
tuple. Moved, changed and lost words all change tuples, so the share of equal entries
falls with the edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from squadlens.llm.tables import bound, load, text_of

KMER = 2
ENTRIES = 64
PICKED = 2
PLACE_BITS = 24
GROUP_SHIFT = 58          # the top 6 bits of a hash name one of the 64 groups
DOCUMENTS_PER_BUCKET = 1024
MAX_BUCKETS = 200_000
SAMPLED_PER_BUCKET = 16


def _same_hash(packed: str, x: Column, i: Column) -> Column:
    before = F.get(F.col(packed), i - 1)
    return (i > 0) & (F.shiftright(x.bitwiseXOR(before), PLACE_BITS) == 0)


def _pack(hashed: Column, place: Column) -> Column:
    """A hash in the upper bits and a place in the lower ones: sorts as one number."""
    return F.shiftleft(F.shiftright(hashed, PLACE_BITS), PLACE_BITS).bitwiseOR(place)


def _place(packed: Column) -> Column:
    return packed.bitwiseAND(F.lit((1 << PLACE_BITS) - 1))


def with_fingerprint(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add the fingerprint of column ``text`` as an array of 64 numbers.

    Texts with the same words in the same order have equal fingerprints. A group without
    k-mers gives a null entry; an empty or missing text has only such entries.
    """
    words = F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), r"\s+"), "")
    # The first word also counts with nothing before it, so that one word makes a k-mer.
    kmers = F.transform("__words", lambda w, i: _pack(
        F.xxhash64(F.get(F.col("__words"), i - 1), w), i.cast("long")))
    df = df.withColumn("__words", words).withColumn("__kmers", F.sort_array(kmers)).drop("__words")
    firsts = F.filter("__kmers", lambda x, i: ~_same_hash("__kmers", x, i))
    later = F.filter("__kmers", lambda x, i: _same_hash("__kmers", x, i))
    df = df.withColumns({"__firsts": firsts, "__later": later}).drop("__kmers")
    # Runs of equal k-mers among the later occurrences, numbered from 1 within each run;
    # the number goes into the hash. First occurrences keep the hash of the k-mer.
    starts = F.filter(F.transform("__later", lambda x, i: F.when(~_same_hash("__later", x, i), i)),
                      lambda at: at.isNotNull())
    df = df.withColumn("__starts", starts)
    runs = F.transform("__starts", lambda at, r: F.transform(
        F.slice(F.col("__later"), at + 1,
                F.coalesce(F.get(F.col("__starts"), r + 1), F.size("__later")) - at),
        lambda x, j: _pack(F.xxhash64(F.shiftright(x, PLACE_BITS), j + 1), _place(x))))
    df = df.withColumn("__numbered", F.sort_array(F.concat("__firsts", F.flatten(runs)))) \
        .drop("__firsts", "__later", "__starts")
    group = lambda x: F.shiftright(x, GROUP_SHIFT)
    picked = F.filter("__numbered", lambda x, i: (i < PICKED) | (
        group(x) != group(F.get(F.col("__numbered"), i - PICKED))))
    df = df.withColumn("__picked", picked).drop("__numbered")

    heads = F.filter(F.transform("__picked", lambda x, i: F.when(
        (i == 0) | (group(x) != group(F.get(F.col("__picked"), i - 1))), i)), lambda at: at.isNotNull())
    df = df.withColumn("__heads", heads)

    def entry(at: Column) -> Column:
        mine = F.filter(F.slice(F.col("__picked"), at + 1, PICKED),
                        lambda x: group(x) == group(F.get(F.col("__picked"), at)))
        in_order = F.array_sort(F.transform(mine, lambda x: F.struct(
            _place(x).alias("place"), F.shiftright(x, PLACE_BITS).alias("kmer"))))
        return F.xxhash64(in_order["kmer"])

    entries = F.map_from_arrays(
        F.transform("__heads", lambda at: group(F.get(F.col("__picked"), at))), F.transform("__heads", entry))
    groups = F.sequence(F.lit(-ENTRIES // 2), F.lit(ENTRIES // 2 - 1))
    return df.withColumn(out, bound(entries, lambda found: F.transform(
        groups, lambda g: F.try_element_at(found, g.cast("long"))))).drop("__picked", "__heads")


def likeness(a: str, b: str) -> Column:
    """Share of equal entries among those that either text fills; 1 if both are empty."""
    filled = F.size(F.filter(F.arrays_zip(F.col(a).alias("x"), F.col(b).alias("y")),
                             lambda p: p["x"].isNotNull() | p["y"].isNotNull()))
    equal = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same))
    return F.when(filled == 0, F.lit(1.0)).otherwise(equal / filled)


def as_text(fingerprint: str) -> Column:
    """A fingerprint as hexadecimal text, 8 digits for each entry."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(
        F.hex(F.coalesce(x, F.lit(0)).bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def range_bounds(docs: DataFrame) -> list[int]:
    """Ids that part the documents into ranges of about equally many, however unevenly the
    ids are spread. They are quantiles of a sample that a hash of the id picks."""
    count = docs.count()
    buckets = min(MAX_BUCKETS, count // DOCUMENTS_PER_BUCKET + 1)
    if buckets == 1:
        return []
    rate = max(1, count // (buckets * SAMPLED_PER_BUCKET))
    sample = docs.where(F.col("doc_id").isNotNull() & (F.pmod(F.xxhash64("doc_id"), F.lit(rate)) == 0)) \
        .select(F.col("doc_id").cast("long")).toPandas()["doc_id"].sort_values().tolist()
    return sorted({sample[len(sample) * i // buckets] for i in range(1, buckets)}) if sample else []


def _range_of(value: Column, bounds: list[int]) -> Column:
    """How many of the sorted bounds are not above the value, by binary search."""
    if not bounds:
        return F.when(value.isNotNull(), F.lit(0))
    known = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<long>")  # one literal, not one for each bound
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(len(bounds).bit_length()))])
    return F.when(value.isNotNull(), F.reduce(steps, F.lit(0), lambda at, step: at + F.when(
        F.get(known, at + step - 1) <= value, step).otherwise(F.lit(0))))


def dealt_in_order(docs: DataFrame) -> tuple[DataFrame, WindowSpec]:
    """Deal documents into ranges of ids, for looking at the next one in descending order.

    Returns the rows and a window over them; ``F.lead`` over it gives the next document's
    value, and after the last document comes the first. Each range ends with a copy of
    the first document of the following range, marked in ``__guest``, so that no sort
    spans the whole table.
    """
    rows = docs.withColumn("__bucket", _range_of(F.col("doc_id"), range_bounds(docs)))
    tops = rows.groupBy("__bucket").agg(F.max("doc_id").alias("__top"))
    order = Window.orderBy(F.desc_nulls_last("__bucket"))
    donors = tops.select("__bucket", F.coalesce(F.lead("__top").over(order), F.first("__top").over(order)).alias("__donor"))
    guests = docs.join(F.broadcast(donors), F.col("doc_id").eqNullSafe(F.col("__donor"))).drop("__donor")
    dealt = rows.withColumn("__guest", F.lit(False)).unionByName(guests.withColumn("__guest", F.lit(True)))
    window = Window.partitionBy("__bucket").orderBy("__guest", F.desc_nulls_last("doc_id"), F.xxhash64(text_of()))
    return dealt.repartition("__bucket"), window


def edit_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and an edited version of it, whose last third is
    replaced by the start of the next document, and say how alike the pairs are."""
    docs = load(spark, folder, "documents").select("doc_id", "text")
    rows, order = dealt_in_order(docs)
    rows = with_fingerprint(rows, "text", "__own") \
        .withColumns({"__next_text": F.lead(text_of()).over(order), "__next": F.lead("__own").over(order)}) \
        .where(~F.col("__guest"))
    length = F.char_length(text_of())
    third = F.floor(length / 3).cast("int")
    rows = rows.select(
        "doc_id", length.cast("long").alias("n_chars"), "__own", "__next",
        F.concat(F.substring(text_of(), F.lit(1), length - third),
                 F.substring(F.coalesce("__next_text", F.lit("")), F.lit(1), third)).alias("__edited_text"))
    rows = with_fingerprint(rows, "__edited_text", "__edited")
    return rows.select(
        "doc_id", "n_chars", F.sha2(F.col("__edited_text").cast("binary"), 256).alias("edited_sha256"),
        as_text("__own").alias("fingerprint"), as_text("__edited").alias("edited_fingerprint"),
        likeness("__own", "__edited").alias("near_edited"), likeness("__own", "__next").alias("near_next"))
