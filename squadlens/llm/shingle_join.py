"""Similarity join of documents on their sets of word n-grams, without losing a link.

Two documents link when the Jaccard similarity of their sets reaches a threshold. Then
they share one of the few rarest n-grams of either, so only documents under one such
n-gram are compared. There, each set is a point: its n-grams are hashed to groups and
counted. The overlap of two sets is at most the sum over groups of the smaller count. An
R-tree over the points uses the same bound for whole boxes, and only pairs that pass it
are verified on the sets themselves.

Groups of copies come first: equal sets are one node, and under each rare n-gram a set is
first compared with one other only. What this connects is not compared again,
so that the work on a group grows with its size and not with its square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squadlens.llm.components import components
from squadlens.llm.tables import load
from squadlens.session import stored

WORDS = 4
PERCENT = 85
GROUPS = 256
FULL = 255                        # a group count of 255 stands for that many or more
LEAF = 32
COMMON_BITS = 18
MAX_BROADCAST_IDS = 2_000_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words; of a shorter text, of the
    whole as one run; none for a text without words. A-Z count as lower case, and ASCII
    white space parts words."""
    import xxhash
    parts = (text or "").encode("utf-8", "ignore").lower().split()
    if not parts:
        return np.zeros(0, np.uint64)
    if len(parts) < words:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(parts))], np.uint64)
    single = np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(parts))
    run = single[:len(parts) - words + 1].copy()
    for i in range(1, words):
        run = (run ^ (run >> np.uint64(31))) * _MIX + single[i:len(parts) - words + 1 + i]
    return np.unique((run ^ (run >> np.uint64(29))) * _MIX)


def _group_counts(tokens: np.ndarray) -> np.ndarray:
    counts = np.bincount((tokens & np.uint64(GROUPS - 1)).astype(np.int64), minlength=GROUPS)
    return np.minimum(counts, FULL).astype(np.uint8)


def _overlap_bound(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """The most n-grams that sets, or boxes of sets, with these group counts can share."""
    smaller = np.minimum(one, two)
    return np.where((smaller == FULL).any(axis=1), np.iinfo(np.int64).max, smaller.sum(axis=1, dtype=np.int64))


def token_frequencies(docs: DataFrame, words: int) -> np.ndarray:
    """How often n-grams occur, added up over 2**18 hash buckets for all documents.

    It only decides which n-grams count as rare; any order gives the same links.
    """
    size = 1 << COMMON_BITS

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total[shingles(text, words) >> np.uint64(64 - COMMON_BITS)] += 1
        at = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": at, "n": total[at]})

    found = docs.select("text").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(size, np.int64)
    out[found["bucket"]] = found["n"]
    return out


def describe_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: ``n`` n-grams, two hashes of the whole set, the ``counts`` per group
    and the ``rare`` n-grams of which linked documents share at least one."""
    frequencies = token_frequencies(docs, words)
    usual = max(1.0, frequencies.mean())
    level = np.log2(1 + frequencies / usual).astype(np.uint64)
    shared = docs.sparkSession.sparkContext.broadcast(level)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                tokens = shingles(text, words)
                n = len(tokens)
                mixed = (tokens ^ (tokens >> np.uint64(33))) * _MIX
                order = np.lexsort((tokens, shared.value[tokens >> np.uint64(64 - COMMON_BITS)]))
                prefix = n - -(-percent * n // 100) + 1 if n else 0
                rows.append((doc_id, n, int(tokens.sum(dtype=np.uint64).astype(np.int64)),
                             int(np.bitwise_xor.reduce(mixed).astype(np.int64)) if n else 0,
                             _group_counts(tokens).tobytes(), tokens[order[:prefix]].astype(np.int64)))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "sum", "mix", "counts", "rare"])

    return docs.select("doc_id", "text").mapInPandas(
        describe, "doc_id long, n long, sum long, mix long, counts binary, rare array<long>")


def _needed(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Overlap that sets of sizes a and b need: 100 * overlap >= percent * union."""
    return -(-percent * (a + b) // (100 + percent))


class CountTree:
    """An R-tree over group counts, packed in order of set size, two levels deep."""

    def __init__(self, sizes: np.ndarray, counts: np.ndarray, percent: int = PERCENT):
        self.order = np.argsort(sizes, kind="stable")
        self.sizes, self.counts, self.percent = sizes[self.order], counts[self.order], percent
        starts = np.arange(0, len(sizes), LEAF)
        self.starts, self.tops = starts, np.maximum.reduceat(self.counts, starts, axis=0)
        self.least = self.sizes[starts]
        self.most = self.sizes[np.minimum(starts + LEAF, len(sizes)) - 1]

    def candidates(self, at: int) -> np.ndarray:
        """Positions after ``at``, in size order, whose overlap with it may suffice."""
        size, own = self.sizes[at], self.counts[at]
        boxes = np.arange(at // LEAF, len(self.starts))
        boxes = boxes[100 * size >= self.percent * self.least[boxes]]
        bound = _overlap_bound(self.tops[boxes], own)
        boxes = boxes[bound >= _needed(size, np.maximum(self.least[boxes], size), self.percent)]
        if not len(boxes):
            return boxes
        points = (self.starts[boxes][:, None] + np.arange(LEAF)).ravel()
        points = points[(points > at) & (points < len(self.sizes))]
        bound = _overlap_bound(self.counts[points], own)
        return points[bound >= _needed(size, self.sizes[points], self.percent)]


def _block_pairs(tokens: np.ndarray, ids: np.ndarray, roots: np.ndarray, sizes: np.ndarray, counts: np.ndarray,
                 percent: int, neighbours: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs that may link among rows with equal tokens, sorted by token and set size.
    With ``neighbours``, only of rows that follow one another, in any order."""
    starts = np.flatnonzero(np.r_[True, tokens[1:] != tokens[:-1]])
    lengths = np.diff(np.r_[starts, len(tokens)])
    large = (lengths > LEAF) & (not neighbours)
    for start, length in zip(starts[large], lengths[large]):
        own = slice(start, start + length)
        tree = CountTree(sizes[own], counts[own], percent)
        for at in range(length):
            found = tree.candidates(at) + start
            found = found[roots[found] != roots[start + at]]
            yield np.full(len(found), ids[start + at]), ids[found]
    # A block that fits one leaf needs no tree: compare rows 1, 2, ... places apart, all blocks at once.
    last = np.repeat(np.where(large, 0, starts + lengths), lengths)
    for apart in range(1, 2 if neighbours else LEAF):
        at = np.flatnonzero(np.arange(len(tokens)) + apart < last)
        if not len(at):
            break
        small, great = np.minimum(sizes[at], sizes[at + apart]), np.maximum(sizes[at], sizes[at + apart])
        at = at[(roots[at] != roots[at + apart]) & (100 * small >= percent * great)]
        bound = _overlap_bound(counts[at], counts[at + apart])
        at = at[bound >= _needed(sizes[at], sizes[at + apart], percent)]
        yield ids[at], ids[at + apart]


def _tree_join(percent: int, neighbours: bool):
    def pairs(rows: pd.DataFrame) -> pd.DataFrame:
        counts = np.frombuffer(b"".join(rows["counts"]), np.uint8).reshape(-1, GROUPS)
        found = list(_block_pairs(*(rows[c].to_numpy() for c in ("token", "doc_id", "root", "n")),
                                  counts, percent, neighbours))
        one, two = (np.concatenate([f[i] for f in found] or [np.zeros(0, np.int64)]) for i in (0, 1))
        return pd.DataFrame({"a": np.maximum(one, two), "b": np.minimum(one, two)}).drop_duplicates()

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:  # sorted by token: the last block of a batch may go on in the next
            batch = batch if rest is None else pd.concat([rest, batch])
            if neighbours and len(batch):  # then its last row is all that the next one needs
                yield pairs(batch)
                rest = batch.iloc[-1:]
                continue
            if len(batch):
                last = batch["token"].to_numpy() == batch["token"].iloc[-1]
                rest = batch[last]
                if not last.all():
                    yield pairs(batch[~last])
        if rest is not None and not neighbours:
            yield pairs(rest)
    return join


def verified(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets are similar enough, compared exactly. Only texts
    that stand in a pair are read and turned into sets."""
    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "tokens": [
                shingles(t, words).astype("<u8").tobytes() for t in batch["text"]]})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for one, two in zip(batch["set_a"], batch["set_b"]):
                one, two = np.frombuffer(one, "<u8"), np.frombuffer(two, "<u8")
                overlap = len(np.intersect1d(one, two, assume_unique=True))
                keep.append(100 * overlap >= percent * (len(one) + len(two) - overlap))
            yield batch.loc[keep, ["a", "b"]]

    pairs = stored(pairs, "candidate-pairs")
    involved = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    if involved.count() <= MAX_BROADCAST_IDS:
        involved = F.broadcast(involved)
    sets = stored(docs.join(involved, "doc_id", "left_semi").mapInPandas(tokens, "doc_id long, tokens binary"), "tokens")
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("tokens").alias(f"set_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInPandas(compare, "a long, b long")


def link_documents(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Group documents that are linked, directly or through others.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id``
    reachable. Documents without words, and missing texts, are linked with nothing. Rows
    that share a ``doc_id`` are one node; rows without one are linked with nothing and have
    no component. Other columns are not used.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = stored(describe_sets(docs, words, percent), "sets")
    named = described.where("doc_id is not null and n > 0")
    classes = stored(named.groupBy("n", "sum", "mix").agg(F.min("doc_id").alias("first")), "set-classes")
    nodes = named.join(classes, (named.doc_id == classes["first"]) & (named["sum"] == classes["sum"])
                       & (named["mix"] == classes["mix"]), "left_semi").select("doc_id", "n", "counts", "rare")

    # Documents under each rare n-gram in order of set size; a linked pair meets in one.
    by_size = Window.partitionBy("token").orderBy("n", "doc_id")
    near = nodes.select("doc_id", "n", F.explode("rare").alias("token")) \
        .withColumns({"before": F.lag("doc_id").over(by_size), "after": F.lead("doc_id").over(by_size)}) \
        .where("before is not null or after is not null").select("token", "doc_id")
    near = stored(near, "rare-tokens")

    def candidates(rows: DataFrame, neighbours: int) -> DataFrame:
        # Neighbours under each n-gram and in each search are others, so that a few connect a whole group.
        order = [F.xxhash64(F.lit(neighbours), "token", "doc_id")] if neighbours else ["n", "doc_id"]
        pairs = rows.join(nodes.select("doc_id", "n", "counts"), "doc_id") \
            .repartition("token").sortWithinPartitions("token", *order) \
            .mapInPandas(_tree_join(percent, neighbours > 0), "a long, b long").distinct()
        return stored(verified(pairs, docs, words, percent), "links")

    def unconnected(roots: DataFrame) -> DataFrame:
        """Rows under n-grams that several components still share."""
        rooted = near.join(roots, near.doc_id == roots.node, "left") \
            .select("token", "doc_id", F.coalesce("root", "doc_id").alias("root"))
        several = rooted.groupBy("token").agg(F.min("root").alias("low"), F.max("root").alias("high")) \
            .where("low < high").select("token")
        return rooted.join(several, "token", "left_semi")

    roots = components(candidates(near.select("token", "doc_id", F.col("doc_id").alias("root")), neighbours=1))
    # Neighbours once more, as the first links leave large groups in a few parts; then all pairs.
    for neighbours in (2, 0):
        more = candidates(unconnected(roots), neighbours)
        roots = components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(more))

    out = described.join(classes, ["n", "sum", "mix"], "left").join(roots, F.col("first") == roots.node, "left")
    return out.select("doc_id", F.col("n").alias("n_shingles"),
                      F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "first", "doc_id")).alias("component_id"))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document at 85 % similarity of its runs of four words."""
    return link_documents(load(spark, folder, "documents"))
