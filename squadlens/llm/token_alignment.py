"""How the tokens of two vocabularies cover the same texts.

Each text is cut into the smallest groups of tokens that both vocabularies end at the same
byte. Two tokens are linked where their bytes overlap; a link's weight is the number of
documents in the corpus that hold it. The most common partner of a token is what it
usually becomes in the other vocabulary.

Links are counted outside memory. A task parts its records of links and documents by token
into runs, sorted and compressed. A heap merges the runs of a part, which counts each pair.
As the pairs of one token come in a row, their maximum is known when the token ends. The
counts then flow back to the runs they came from, and from there to the documents.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squadlens.llm.tables import load
from squadlens.llm.tokens import RUN_OF_SPACE
from squadlens.session import stored

PARTS = 32                        # by the lowest bits of the first vocabulary's ids
RUN_RECORDS = 2_000_000
MERGED_RUNS = 64
SLICE_BYTES = 4 << 20
CACHED_WORDS = 300_000
_SIDE = 20                        # bits of an id in a pair
_PAIR = 2 * _SIDE
#: How a byte-level vocabulary splits texts before it merges bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _bytes_of_letters() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others, in
    order, as the characters from 256 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TwoVocabularies:
    """A byte-level and a piece vocabulary, with the bytes of every token."""

    def __init__(self, byte_level: str, pieces: str):
        import sentencepiece
        import tiktoken
        with open(byte_level, encoding="utf-8") as file:
            entries = json.load(file)["model"]["vocab"]
        letters = _bytes_of_letters()
        ranks = {bytes(letters[x] for x in token): i for token, i in entries.items()}
        # The ids of such a vocabulary are in order of its merges, so they serve as ranks.
        self._fast = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, tuple | None] = {}
        self._pieces = sentencepiece.SentencePieceProcessor(model_file=pieces)
        size = self._pieces.get_piece_size()
        names = [self._pieces.id_to_piece(i) for i in range(size)]
        self.bytes_a = [b""] * (1 + max(ranks.values()))
        for token, i in ranks.items():
            self.bytes_a[i] = token
        self.bytes_b = [bytes([int(name[3:-1], 16)]) if self._pieces.is_byte(i)
                        else name.replace("▁", " ").encode("utf-8") for i, name in enumerate(names)]
        self.length_a, self.length_b = (np.array([len(t) for t in side]) for side in (self.bytes_a, self.bytes_b))
        self.names_a, self.names_b = ({end: np.array([f"{i}{end}" for i in range(len(side))], dtype=object)
                                       for end in ends} for side, ends in ((self.bytes_a, ",|"), (self.bytes_b, ",;")))

    def encode(self, text: str) -> tuple[list[int], list[int]] | None:
        """The ids of both sides, or nothing if either does not give back the text's bytes."""
        ids = self._fast.encode_ordinary(f" {text}"), self._pieces.encode(text)
        want = b" " + text.encode("utf-8")
        same = all(b"".join(map(table.__getitem__, own)) == want for table, own in zip((self.bytes_a, self.bytes_b), ids))
        return ids if same else None


@lru_cache(maxsize=1)
def two_vocabularies(byte_level: str, pieces: str) -> TwoVocabularies:
    """Both vocabularies, kept between the tasks of one worker."""
    return TwoVocabularies(byte_level, pieces)


def aligned(both: TwoVocabularies, texts: list[str]) -> list[tuple[int, int, int, str, bytes] | None]:
    """Align texts that may stand in a row, parted by one space each.

    Per text the number of tokens of each side and of groups, the groups as
    ``a1,a2|b1;a3|b2``, and the linked pairs; nothing where a side does not give back the
    text's bytes.
    """
    ids = both.encode(" ".join(texts))
    if ids is None:
        half = len(texts) // 2
        return aligned(both, texts[:half]) + aligned(both, texts[half:]) if half else [None]
    a, b = (np.array(side, np.int64) for side in ids)
    end_a, end_b = np.cumsum(both.length_a[a]), np.cumsum(both.length_b[b])
    ends_a, ends_b = np.zeros(end_a[-1] + 1, bool), np.zeros(end_a[-1] + 1, bool)
    ends_a[end_a], ends_b[end_b] = True, True
    # Between two ends of either side lie one token of each: that is one link.
    either, cuts = np.flatnonzero(ends_a | ends_b), np.flatnonzero(ends_a & ends_b)
    pairs = a[np.searchsorted(end_a, either)] << _SIDE | b[np.searchsorted(end_b, either)]

    group_a, group_b = np.searchsorted(cuts, end_a), np.searchsorted(cuts, end_b)
    before_a, before_b = (np.r_[0, np.cumsum(np.bincount(g, minlength=len(cuts)))] for g in (group_a, group_b))
    names = np.empty(len(a) + len(b), dtype=object)
    names[np.arange(len(a)) + before_b[group_a]] = np.where(ends_b[end_a], both.names_a["|"][a], both.names_a[","][a])
    names[np.arange(len(b)) + before_a[group_b + 1]] = np.where(ends_a[end_b], both.names_b[";"][b], both.names_b[","][b])

    names, pairs = names.tolist(), pairs.tobytes()
    text_end = np.cumsum([1 + len(t.encode("utf-8")) for t in texts])
    n_a, n_b, n_groups, n_links = ([0] + np.searchsorted(x, text_end, side="right").tolist()
                                   for x in (end_a, end_b, cuts, either))
    return [(n_a[i + 1] - n_a[i], n_b[i + 1] - n_b[i], n_groups[i + 1] - n_groups[i],
             "".join(names[n_a[i] + n_b[i]:n_a[i + 1] + n_b[i + 1]])[:-1], pairs[8 * n_links[i]:8 * n_links[i + 1]])
            for i in range(len(texts))]


def aligned_texts(both: TwoVocabularies, texts: list[str | None]) -> tuple[pd.DataFrame, np.ndarray]:
    """Per text ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and ``groups``; and the linked
    pairs of all texts in a row.

    No token of either side goes on behind a single space, so a text's alignment is that of
    its words in a row, and each distinct word is aligned once. Texts with longer white
    space are aligned as a whole.
    """
    spaced = [bool(t) and ("  " in f" {t} " or RUN_OF_SPACE.search(t) is not None) for t in texts]
    parted = [[] if not t else [t] if whole else t.split(" ") for t, whole in zip(texts, spaced)]
    known = both.known
    if len(known) > CACHED_WORDS:
        known.clear()
    known.update((t, aligned(both, [t])[0]) for t, whole in zip(texts, spaced) if whole)
    new = list({w for words in parted for w in words if w not in known})
    for at in range(0, len(new), 20_000):
        known.update(zip(new[at:at + 20_000], aligned(both, new[at:at + 20_000])))
    rows, pairs = [], []
    for words in parted:
        found = [known[w] for w in words]
        if not found or None in found:
            rows.append((0, 0, 0, 0, ""))
            continue
        n_a, n_b, n_groups, groups, links = zip(*found)
        pairs.append(b"".join(links))
        rows.append((sum(n_a), sum(n_b), sum(n_groups), len(pairs[-1]) // 8, ";".join(groups)))
    out = pd.DataFrame(rows, columns=["n_a", "n_b", "n_groups", "n_links", "groups"]).astype({"groups": object})
    return out, np.frombuffer(b"".join(pairs), np.int64)


def _packed(values: np.ndarray) -> bytes:
    import zstandard
    return zstandard.ZstdCompressor(level=1).compress(np.diff(values, prepend=0).astype("<i8").tobytes())


def _unpacked(data: bytes) -> np.ndarray:
    import zstandard
    return np.cumsum(np.frombuffer(zstandard.ZstdDecompressor().decompress(data), "<i8"))


def sorted_runs(records: list[np.ndarray], chunk: int) -> pd.DataFrame:
    """Records of a document's number and a pair, as one compressed run for each part:
    the distinct pairs in order, how many documents hold each one, those documents and how
    often each of them links the pair."""
    keys, links = np.unique(np.concatenate(records), return_counts=True)
    pairs, numbers = keys & ((1 << _PAIR) - 1), keys >> _PAIR
    order = np.argsort(pairs, kind="stable")
    pairs, numbers, links = pairs[order], numbers[order], links[order]
    part, rows = (pairs >> _SIDE) % PARTS, []
    for number in np.unique(part):
        own = part == number
        distinct, sizes = np.unique(pairs[own], return_counts=True)
        rows.append((chunk, int(number), *map(_packed, (distinct, sizes, numbers[own], links[own]))))
    return pd.DataFrame(rows, columns=["chunk", "part", "pairs", "sizes", "numbers", "links"]).assign(groups=None)


def merge_runs(runs: pd.DataFrame) -> pd.DataFrame:
    """One run out of several of a part, with the sizes of equal pairs added up."""
    pairs, sizes = ([_unpacked(x) for x in runs[c]] for c in ("pairs", "sizes"))
    # The run's number in the lowest bits tells where a merged pair came from.
    marked = [(own << 16 | i).tolist() for i, own in enumerate(pairs)]
    order = np.fromiter(heapq.merge(*marked), np.int64, sum(map(len, marked)))
    source, merged = order & 0xFFFF, order >> 16
    size = np.empty(len(order), np.int64)
    for i, own in enumerate(sizes):
        size[source == i] = own
    starts = np.flatnonzero(np.diff(merged, prepend=-1))
    return pd.DataFrame({"part": runs["part"].iloc[:1].to_numpy(), "pairs": [_packed(merged[starts])],
                         "sizes": [_packed(np.add.reduceat(size, starts))]})


def pair_counts(runs: DataFrame) -> DataFrame:
    """``pair``, the number of ``documents`` that hold it, and whether no other pair of its
    first token has more (``best``). Merges in levels, so that no task sees all runs."""
    level = runs.select("chunk", "part", "pairs", "sizes")
    left = level.groupBy("part").count().agg(F.max("count")).first()[0] or 0
    while left > 1:
        left = -(-left // MERGED_RUNS)
        # At random, so a group may have some more than MERGED_RUNS.
        level = stored(level.groupBy("part", F.pmod(F.xxhash64("chunk"), F.lit(left))).applyInPandas(
            merge_runs, "part int, pairs binary, sizes binary").withColumn("chunk", F.monotonically_increasing_id()),
            "merged-runs")

    def rated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pairs, sizes in zip(batch["pairs"], batch["sizes"]):
                pairs, sizes = _unpacked(pairs), _unpacked(sizes)
                starts = np.flatnonzero(np.diff(pairs >> _SIDE, prepend=-1))
                most = np.repeat(np.maximum.reduceat(sizes, starts), np.diff(np.r_[starts, len(pairs)]))
                yield pd.DataFrame({"pair": pairs, "documents": sizes, "best": sizes == most})

    return level.select("pairs", "sizes").mapInPandas(rated, "pair long, documents long, best boolean")


def _contributions(runs: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
    """What the counts of a chunk's pairs add to each of its documents."""
    counts = counts.sort_values("pair")
    known, documents, best = (counts[c].to_numpy() for c in ("pair", "documents", "best"))
    size = 0 if runs.empty else 1 + max(int(_unpacked(x).max()) for x in runs["numbers"])
    n_best, total = np.zeros(size, np.int64), np.zeros(size, np.int64)
    for row in runs.itertuples():
        at = np.repeat(np.searchsorted(known, _unpacked(row.pairs)), _unpacked(row.sizes))
        numbers, links = _unpacked(row.numbers), _unpacked(row.links)
        np.add.at(n_best, numbers, links * best[at])
        np.add.at(total, numbers, links * documents[at])
    number = np.flatnonzero(total)
    return pd.DataFrame({"chunk": runs["chunk"].iloc[:1].repeat(len(number)).to_numpy(), "number": number,
                         "n_best": n_best[number], "count_sum": total[number]})


def align_tokens(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None,
                 describe: Column | None = None) -> DataFrame:
    """Align the tokens of two vocabularies in every text of ``docs``.

    Returns ``doc_id``, the tokens of each side (``n_a``, ``n_b``), ``n_groups``,
    ``n_links``, how many links are their first token's most common (``n_best``, ties
    included), the documents that hold each link, added up (``count_sum``), and
    ``groups``, as ``a1,a2|b1;a3|b2``. ``describe`` may shorten ``groups`` before rows are
    stored. Texts that are missing or empty, or that a vocabulary cannot give back byte
    for byte, have zeros and no groups. Each row counts as a document, also one that
    repeats another or has no id. An empty table gives an empty one. Other columns are not
    used. The vocabularies are files; by default those in the folder ``TOKENIZER_DIR``.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    byte_level = byte_level or os.path.join(folder, "byte_bpe_50k.json")
    pieces = pieces or os.path.join(folder, "piece_bpe_32k.model")
    columns = ["chunk", "number", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "part", "pairs", "sizes",
               "numbers", "links"]

    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both, chunk, number, held = two_vocabularies(byte_level, pieces), TaskContext.get().partitionId() << 32, 0, []
        for batch in batches:
            # Few texts at a time, so that memory does not depend on how long they are.
            part = np.cumsum(batch["text"].str.len().fillna(0)) // SLICE_BYTES
            for _, own in batch.groupby(part.to_numpy(), sort=False):
                out, pairs = aligned_texts(both, [None if pd.isna(t) else t for t in own["text"]])
                numbers = np.arange(number, number + len(out))
                held.append(np.repeat(numbers, out["n_links"]) << _PAIR | pairs)
                yield out.assign(chunk=chunk, number=numbers, doc_id=pd.array(own["doc_id"], dtype="Int64"))
                number += len(out)
                if sum(map(len, held)) >= RUN_RECORDS or number >= RUN_RECORDS:
                    yield sorted_runs(held, chunk)
                    chunk, number, held = chunk + 1, 0, []
        if held:
            yield sorted_runs(held, chunk)

    schema = "chunk long, number long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, " \
             "part int, pairs binary, sizes binary, numbers binary, links binary"
    both = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        lambda batches: (out.reindex(columns=columns) for out in chunks(batches)), schema)
    both = stored(both if describe is None else both.withColumn("groups", describe), "alignments")
    runs = both.where("part is not null").select("chunk", "part", "pairs", "sizes", "numbers", "links")

    def pairs_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for chunk, pairs in zip(batch["chunk"], batch["pairs"]):
                yield pd.DataFrame({"chunk": chunk, "pair": _unpacked(pairs)})

    counts = runs.select("chunk", "pairs").mapInPandas(pairs_of, "chunk long, pair long").join(pair_counts(runs), "pair")
    back = runs.groupBy("chunk").cogroup(counts.groupBy("chunk")).applyInPandas(
        _contributions, "chunk long, number long, n_best long, count_sum long")
    return both.where("part is null").join(back, ["chunk", "number"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups")


def alignment_report(spark: SparkSession, folder: str) -> DataFrame:
    """The alignment of every document, with a digest of its groups."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return align_tokens(load(spark, folder, "documents"), describe=digest).withColumnRenamed("groups", "groups_sha256")
