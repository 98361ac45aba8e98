"""Removal of long byte strings that an earlier document already holds.

Every string of ``LENGTH`` bytes is found through a sampled suffix: the k-mer with the
smallest hash inside the string, which equal strings have at the same place. Suffixes
from sampled places that only one document has are dropped at once. The others are sorted
with a common-prefix-aware merge sort: each task sorts its own, sends them as front-coded
runs (shared prefix length and the rest), and a loser tree merges the runs of a range
without comparing known prefixes again. The prefix lengths that come out of the merge say
which suffixes agree for how long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadlens.llm.tables import load
from squadlens.session import stored

LENGTH, KMER = 50, 20
LEFT = LENGTH - KMER              # bytes before a sampled place that a string can reach
WIDTH = LENGTH + LEFT
PAD = 0xFF                        # never a byte of UTF-8
RANGE_ROWS = 200_000
RUN_ROWS = 500_000                # contexts that a task sorts at once
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BYTE = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        values, span = pick(values[:-span], values[span:]), 2 * span
    rest = width - span
    return pick(values[:-rest], values[rest:]) if rest else values


def sampled_places(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Places and k-mer hashes; each string of ``LENGTH`` bytes holds at least one."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    one = _BYTE[np.frombuffer(data, np.uint8)]
    join = lambda a, b, gap: (a[:len(b) - gap] ^ (a[:len(b) - gap] >> np.uint64(29))) * _MIX + b[gap:]
    two = join(one, one, 1)
    four = join(two, two, 2)
    eight = join(four, four, 4)
    sixteen = join(eight, eight, 8)
    kmers = join(sixteen, four, 16)
    kmers = (kmers ^ (kmers >> np.uint64(32))) * _MIX
    lowest = _sliding(kmers, LEFT + 1, np.minimum)
    edge = np.zeros(LEFT, np.uint64)
    places = np.flatnonzero(_sliding(np.concatenate([edge, lowest, edge]), LEFT + 1, np.maximum) == kmers)
    return places, kmers[places]


def _repeated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of rows sorted by k-mer and document, those whose k-mer several documents have."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        key, doc = batch["kmer"].to_numpy(), batch["doc_id"].to_numpy()
        starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        ends = np.r_[starts[1:], len(key)]
        several = np.repeat(doc[starts] != doc[ends - 1], ends - starts)
        open_from = starts[-1]
        if several[open_from]:  # known to be shared: one row of its first document stands for the rest
            yield batch.loc[several, ["doc_id", "place"]]
            rest = batch.iloc[[open_from]].assign(place=-1)
        else:
            yield batch.loc[several, ["doc_id", "place"]]
            rest = batch.iloc[open_from:]


def contexts(data: bytes, places: np.ndarray) -> np.ndarray:
    """One row per place: the bytes from it on, then those before it, backwards."""
    padded = np.full(len(data) + LEFT + LENGTH, PAD, np.uint8)
    padded[LEFT:LEFT + len(data)] = np.frombuffer(data, np.uint8)
    steps = np.concatenate([np.arange(LENGTH), -1 - np.arange(LEFT)])
    return padded[places[:, None] + LEFT + steps]


def _names(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit hashes of each context."""
    words = np.ascontiguousarray(rows).view("<u8")
    a, b = np.zeros(len(rows), np.uint64), np.ones(len(rows), np.uint64)
    for i in range(words.shape[1]):
        a = (a ^ words[:, i]) * _MIX
        a ^= a >> np.uint64(32)
        b = (b + words[:, i]) * np.uint64(0xC2B2AE3D27D4EB4F)
        b ^= b >> np.uint64(29)
    return a.astype(np.int64), b.astype(np.int64)


def front_coded(rows: np.ndarray) -> tuple[bytes, bytes]:
    """Sorted distinct rows as shared prefix lengths and remaining bytes."""
    shared = np.zeros(len(rows), np.uint8)
    shared[1:] = (rows[1:] != rows[:-1]).argmax(axis=1)
    return shared.tobytes(), rows[np.arange(WIDTH) >= shared[:, None]].tobytes()


def sorted_runs(held: list[tuple[np.ndarray, np.ndarray]], ranges: int) -> Iterator[pd.DataFrame]:
    """Contexts and their documents as one front-coded run for each range, with the smallest
    and the largest document of every distinct context."""
    import zstandard
    pack = zstandard.ZstdCompressor(level=1)
    rows, doc_ids = (np.concatenate(part) for part in zip(*held))
    if not len(rows):
        return
    order = np.argsort(np.ascontiguousarray(rows).view(f"S{WIDTH}").ravel())
    rows, doc_ids = rows[order], doc_ids[order]
    starts = np.flatnonzero(np.r_[True, (rows[1:] != rows[:-1]).any(axis=1)])
    rows, first, last = rows[starts], np.minimum.reduceat(doc_ids, starts), np.maximum.reduceat(doc_ids, starts)
    number = _names(np.pad(rows[:, :KMER], ((0, 0), (0, -KMER % 8))))[0].astype(np.uint64) % np.uint64(ranges)
    for own in np.unique(number):
        at = np.flatnonzero(number == own)
        shared, rest = front_coded(rows[at])
        columns = {"shared": shared, "rest": rest, "first": first[at].astype("<i8").tobytes(), "last": last[at].astype("<i8").tobytes()}
        yield pd.DataFrame({"range": [int(own)], **{name: [pack.compress(data)] for name, data in columns.items()}})


def decoded(shared: bytes, rest: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Undo ``front_coded``: the rows and their shared prefix lengths."""
    lengths = np.frombuffer(shared, np.uint8)
    own = np.arange(WIDTH) >= lengths[:, None]
    rows = np.zeros(own.shape, np.uint8)
    rows[own] = np.frombuffer(rest, np.uint8)
    source = np.maximum.accumulate(np.where(own, np.arange(len(rows))[:, None], 0), axis=0)
    return rows[source, np.arange(WIDTH)], lengths


def merged(runs: list[tuple[list[bytes], list[int]]]) -> Iterator[tuple[int, int, int]]:
    """Merge sorted runs with a loser tree that knows shared prefixes.

    A run is its strings and their shared prefix lengths with the one before. Yields run,
    index and the prefix shared with the string yielded before. All players hold their
    shared prefix with the last winner: the longer one is smaller, and only equally long
    ones are compared, from there on.
    """
    size = 1
    while size < len(runs):
        size *= 2
    at = [0] * len(runs)

    def play(one: tuple | None, two: tuple | None) -> tuple:
        """Winner and loser; a player is (run, shared prefix, string)."""
        if one is None or two is None:
            return (two, one) if one is None else (one, two)
        if one[1] != two[1]:
            return (one, two) if one[1] > two[1] else (two, one)
        a, b, i = one[2], two[2], one[1]
        if a == b:
            return one, (two[0], len(b), b)
        while a[i] == b[i]:
            i += 1
        return (one, (two[0], i, b)) if a[i] < b[i] else (two, (one[0], i, a))

    losers: list[tuple | None] = [None] * size

    def build(node: int) -> tuple | None:
        if node >= size:
            run = node - size
            return (run, 0, runs[run][0][0]) if run < len(runs) and runs[run][0] else None
        winner, losers[node] = play(build(2 * node), build(2 * node + 1))
        return winner

    winner = build(1)
    while winner is not None:
        run = winner[0]
        yield run, at[run], winner[1]
        at[run] += 1
        strings, shared = runs[run]
        winner = (run, shared[at[run]], strings[at[run]]) if at[run] < len(strings) else None
        node = (run + size) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def earliest_holders(rows: np.ndarray, shared: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For sorted distinct contexts, the smallest document holding the string that starts
    0, 1, ... ``LEFT`` bytes before the place; the largest number where there is none."""
    out = np.full((len(rows), LEFT + 1), np.iinfo(np.int64).max)
    left = np.zeros(len(rows), np.uint64)
    for before in range(LEFT + 1):
        if before:
            left = (left ^ (left >> np.uint64(31))) * _MIX + _BYTE[rows[:, LENGTH + before - 1]]
        valid = rows[:, LENGTH - before - 1] != PAD
        if before:
            valid &= rows[:, LENGTH + before - 1] != PAD
        group = np.cumsum(shared < LENGTH - before).astype(np.uint64)
        name = left ^ (group * np.uint64(0xC2B2AE3D27D4EB4F))
        order = np.argsort(name, kind="stable")
        starts = np.flatnonzero(np.r_[True, name[order][1:] != name[order][:-1]])
        least = np.minimum.reduceat(first[order], starts)
        found = np.empty(len(rows), np.int64)
        found[order] = np.repeat(least, np.diff(np.r_[starts, len(rows)]))
        out[valid, before] = found[valid]
    return out


def _merge_range(blobs: pd.DataFrame) -> pd.DataFrame:
    import zstandard
    unpack = zstandard.ZstdDecompressor()
    blobs = pd.DataFrame({c: [unpack.decompress(x) for x in blobs[c]] for c in ("shared", "rest", "first", "last")})
    parts = [decoded(s, r) for s, r in zip(blobs["shared"], blobs["rest"])]
    runs = [([row.tobytes() for row in rows], lengths.tolist()) for rows, lengths in parts]
    order = np.array(list(merged(runs)), dtype=np.int64).reshape(-1, 3)
    offsets = np.cumsum([0] + [len(rows) for rows, _ in parts])
    at = offsets[order[:, 0]] + order[:, 1]
    docs = [np.concatenate([np.frombuffer(b, "<i8") for b in blobs[c]])[at] for c in ("first", "last")]
    starts = np.flatnonzero(order[:, 2] < WIDTH)  # equal contexts of several runs become one
    rows = np.concatenate([rows for rows, _ in parts])[at[starts]]
    first, last = np.minimum.reduceat(docs[0], starts), np.maximum.reduceat(docs[1], starts)
    holders = earliest_holders(rows, order[starts, 2], first)
    change = np.ones(holders.shape, bool)
    change[:, 1:] = holders[:, 1:] != holders[:, :-1]
    row, low = np.nonzero(change)
    high = np.where(np.r_[row[1:] == row[:-1], False], np.r_[low[1:], 0] - 1, LEFT)
    holder = holders[row, low]
    keep = holder < last[row]
    a, b = _names(rows)
    return pd.DataFrame({"a": a[row], "b": b[row], "low": low, "high": high, "holder": holder})[keep]


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Byte spans (``doc_id``, ``spans`` of start and end) covered by strings of 50 bytes
    that also start in a document with a smaller ``doc_id``."""
    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                found = [sampled_places((t or "").encode("utf-8", "ignore")) for t in part["text"]]
                yield pd.DataFrame({"kmer": np.concatenate([k for _, k in found]).astype(np.int64),
                                    "doc_id": np.repeat(part["doc_id"].to_numpy(np.int64), [len(p) for p, _ in found]),
                                    "place": np.concatenate([p for p, _ in found]).astype(np.int32)})

    docs = docs.where("doc_id is not null")
    places = docs.mapInPandas(sample, "kmer long, doc_id long, place int").repartition("kmer") \
        .sortWithinPartitions("kmer", "doc_id").mapInPandas(_repeated, "doc_id long, place int").where("place >= 0")
    places = stored(places.groupBy("doc_id").agg(F.collect_set("place").alias("places")), "places")
    ranges = places.agg(F.sum(F.size("places"))).first()[0] or 0
    ranges = ranges // RANGE_ROWS + 1

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start:start + 500]
                texts = [(t or "").encode("utf-8", "ignore") for t in part["text"]]
                places = [np.sort(np.asarray(at, dtype=np.int64)) for at in part["places"]]
                places = [at[at < len(data)] for at, data in zip(places, texts)]
                rows = np.concatenate([contexts(data, at) for data, at in zip(texts, places)])
                doc_ids = np.repeat(part["doc_id"].to_numpy(np.int64), [len(at) for at in places])
                a, b = _names(rows)
                yield pd.DataFrame({"a": a, "b": b, "doc_id": doc_ids, "place": np.concatenate(places)})
                held.append((rows, doc_ids))
                if sum(len(own) for _, own in held) >= RUN_ROWS:
                    yield from sorted_runs(held, ranges)
                    held = []
        if held:
            yield from sorted_runs(held, ranges)

    schema = "range int, shared binary, rest binary, first binary, last binary, a long, b long, doc_id long, place int"
    columns = [c.split()[0] for c in schema.split(", ")]
    both = stored(docs.join(places, "doc_id").mapInPandas(
        lambda batches: (frame.reindex(columns=columns) for frame in runs(batches)), schema), "suffix-runs")
    # Each step is stored, so that its shuffle files go before the next one writes its own.
    found = stored(both.where("range is not null").select("range", "shared", "rest", "first", "last").groupBy("range")
                   .applyInPandas(_merge_range, "a long, b long, low int, high int, holder long"), "string-holders")
    return stored(both.where("range is null").select("a", "b", "doc_id", "place").join(found, ["a", "b"])
                  .where("doc_id > holder").groupBy("doc_id").agg(F.collect_set(F.struct(
                      (F.col("place") - F.col("high")).alias("start"),
                      (F.col("place") - F.col("low") + LENGTH).alias("end"))).alias("spans")), "repeated-spans")


def drop_repeated_strings(docs: DataFrame) -> DataFrame:
    """Remove from each text the bytes that ``repeated_spans`` covers.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    the remaining bytes as ``kept``. Missing and empty texts have no bytes; rows without a
    ``doc_id`` keep all of theirs. Repeated rows are treated alike; a ``doc_id`` must not
    stand for two different texts. Other columns are not used.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(batch["doc_id"], batch["text"], batch["spans"]):
                data = np.frombuffer((text or "").encode("utf-8", "ignore"), np.uint8)
                depth = np.zeros(len(data) + 1, np.int64)
                if spans is not None and len(spans):
                    spans = np.asarray(spans, dtype=np.int64)
                    np.add.at(depth, (spans >> 32).clip(0, len(data)), 1)
                    np.add.at(depth, (spans & 0xFFFFFFFF).clip(0, len(data)), -1)
                gone = np.cumsum(depth)[:-1] > 0
                begins = gone & ~np.r_[False, gone[:-1]] if len(gone) else gone
                rows.append((doc_id, len(data), int(gone.sum()), int(begins.sum()), data[~gone].tobytes()))
            out = pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
            yield out.assign(doc_id=out["doc_id"].astype("Int64"))

    # As one number each, spans reach Python as arrays.
    numbers = F.transform("spans", lambda s: F.shiftleft(F.greatest(s.start, F.lit(0)).cast("long"), 32) + s.end)
    return docs.join(repeated_spans(docs), "doc_id", "left").select("doc_id", "text", numbers.alias("spans")) \
        .mapInPandas(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_string_report(spark: SparkSession, folder: str) -> DataFrame:
    """What is removed from each document, with a digest of the bytes that stay."""
    return drop_repeated_strings(load(spark, folder, "documents")) \
        .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
