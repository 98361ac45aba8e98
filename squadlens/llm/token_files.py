"""Token ids in compressed shards that can be decoded in parallel.

Ids are coded by a range asymmetric numeral system with static frequencies. A shard has
one frequency table, shared by its blocks. A block codes its ids in interleaved lanes,
which vectorises, and is independent of other blocks: the shard's directory holds a
checkpoint for each one, with its place, its lane states and a checksum.

Shard layout, little-endian: magic ``TIDS``, then unsigned 32-bit numbers: length of the
directory, number of symbols; the symbols and their frequencies; the directory (for each
block: ids, lanes, 32-bit words, CRC-32 of the ids); then for each block its final lane
states (64 bit) and its words.

Spark writes the shards as rows of a Parquet table in the shared folder, so that any file
system works and a lost task is written again as a whole.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squadlens.llm.tables import load
from squadlens.llm.tokens import END_OF_TEXT, encoder
from squadlens.session import scratch_path

MAGIC = b"TIDS"
SCALE_BITS = 20
LOWEST = np.uint64(1 << 31)
BLOCK_IDS, SHARD_IDS = 1 << 20, 1 << 22
FILE_BYTES = 16 << 20             # of text that one task encodes
MAX_LANES, LANE_IDS = 4096, 64
_WORD, _SCALE = np.uint64(32), np.uint64(SCALE_BITS)


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Frequencies of at least 1 that add up to the scale of the code."""
    total = 1 << SCALE_BITS
    scaled = np.maximum(1, counts * (total / counts.sum())).astype(np.int64)
    # Rounding up rare symbols may exceed the scale: the most frequent ones give way.
    order, excess = np.argsort(-scaled), int(scaled.sum()) - total
    if excess < 0:
        scaled[order[0]] -= excess
    for i in order:
        if excess <= 0:
            break
        cut = min(excess, int(scaled[i]) - 1, max(1, int(scaled[i]) // 2))
        scaled[i] -= cut
        excess -= cut
    if excess > 0:
        raise ValueError("more distinct ids than the scale of the code allows")
    return scaled.astype(np.uint64)


def _encode_block(symbols: np.ndarray, frequency: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lanes = min(MAX_LANES, -(-len(symbols) // LANE_IDS))
    state, words = np.full(lanes, LOWEST), []
    steps = -(-len(symbols) // lanes)
    for step in range(steps - 1, -1, -1):  # decoding yields the ids in the opposite order
        now = symbols[step * lanes:(step + 1) * lanes]
        own, f = state[:len(now)], frequency[now]
        full = own >= (f << np.uint64(63 - SCALE_BITS))
        words.append((own[full] & np.uint64(0xFFFFFFFF)).astype("<u4"))
        own[full] >>= _WORD
        quotient = own // f
        state[:len(now)] = (quotient << _SCALE) + (own - quotient * f) + first[now]
    return state, np.concatenate(words[::-1])


def _decode_block(count: int, state: np.ndarray, words: np.ndarray, frequency: np.ndarray, first: np.ndarray,
                  symbol_at: np.ndarray) -> np.ndarray:
    lanes, out, read = len(state), np.empty(count, dtype=np.int64), 0
    state, mask = state.copy(), np.uint64((1 << SCALE_BITS) - 1)
    for start in range(0, count, lanes):
        own = state[:min(lanes, count - start)]
        slot = own & mask
        now = symbol_at[slot]
        own[:] = frequency[now] * (own >> _SCALE) + slot - first[now]
        low = own < LOWEST
        more = int(low.sum())
        own[low] = (own[low] << _WORD) | words[read:read + more]
        read += more
        out[start:start + len(own)] = now
    return out


def encode_shard(ids: np.ndarray) -> bytes:
    """Compress ids into one shard."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    counts, place = counts[symbols], np.zeros(len(counts), np.int32)
    place[symbols] = np.arange(len(symbols))
    coded, directory, body = place[ids], [], []
    frequency = scaled_frequencies(counts) if len(ids) else np.zeros(0, np.uint64)
    first = np.cumsum(frequency) - frequency
    for start in range(0, len(ids), BLOCK_IDS):
        own = ids[start:start + BLOCK_IDS]
        state, words = _encode_block(coded[start:start + BLOCK_IDS], frequency, first.astype(np.uint64))
        directory.append((len(own), len(state), len(words), zlib.crc32(own.astype("<u4").tobytes())))
        body += [state.astype("<u8").tobytes(), words.tobytes()]
    return b"".join([MAGIC, np.array([len(directory), len(symbols)], "<u4").tobytes(),
                     symbols.astype("<u4").tobytes(), frequency.astype("<u4").tobytes(),
                     np.array(directory, "<u4").tobytes(), *body])


def decode_shard(data: bytes) -> np.ndarray:
    """The ids of a shard; raises ``ValueError`` if it is damaged."""
    if data[:4] != MAGIC:
        raise ValueError("not a shard of token ids")
    blocks, size = np.frombuffer(data, "<u4", 2, 4)
    symbols, frequency = np.frombuffer(data, "<u4", 2 * int(size), 12).reshape(2, -1)
    at = 12 + 8 * int(size)
    directory = np.frombuffer(data, "<u4", 4 * int(blocks), at).reshape(-1, 4)
    at += 16 * int(blocks)
    frequency = frequency.astype(np.uint64)
    first = (np.cumsum(frequency) - frequency).astype(np.uint64)
    symbol_at, out = np.repeat(np.arange(size, dtype=np.int32), frequency.astype(np.int64)), []
    for count, lanes, length, checksum in directory.tolist():
        state = np.frombuffer(data, "<u8", lanes, at)
        words = np.frombuffer(data, "<u4", length, at + 8 * lanes).astype(np.uint64)
        at += 8 * lanes + 4 * length
        ids = symbols[_decode_block(count, state, words, frequency, first, symbol_at)].astype("<u4")
        if zlib.crc32(ids.tobytes()) != checksum:
            raise ValueError("a block of token ids does not match its checksum")
        out.append(ids)
    return np.concatenate(out) if out else np.zeros(0, "<u4")


def write_token_files(docs: DataFrame, path: str, vocabulary: str | None = None, end_id: int = END_OF_TEXT) -> None:
    """Tokenize ``docs``, end each text with ``end_id`` and write all ids to ``path`` in
    ascending order of ``doc_id`` (rows without one first).

    The table has a row per shard: ``file`` and ``shard`` (its place), ``doc_ids``,
    ``lengths`` and ``ids``. A missing text is an empty one and gives the end id alone.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    end = np.array([end_id], dtype="<u4").tobytes()

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        file, shard, held, doc_ids = TaskContext.get().partitionId(), 0, [], []

        def shut() -> pd.DataFrame:
            return pd.DataFrame({"file": [file], "shard": [shard], "doc_ids": [doc_ids],
                                 "lengths": [[len(ids) // 4 for ids in held]],
                                 "ids": [encode_shard(np.frombuffer(b"".join(held), "<u4"))]})

        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                held += [ids + end for ids in encoder(vocabulary).encode(part["text"])]
                doc_ids += [None if pd.isna(i) else int(i) for i in part["doc_id"]]
                if sum(map(len, held)) >= 4 * SHARD_IDS:
                    yield shut()
                    shard, held, doc_ids = shard + 1, [], []
        if held:
            yield shut()

    parts = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // FILE_BYTES + 1
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(parts, "doc_id") \
        .sortWithinPartitions("doc_id", F.xxhash64("text")) \
        .mapInPandas(shards, "file int, shard int, doc_ids array<long>, lengths array<int>, ids binary") \
        .write.parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Read documents back: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens``, ``ids_crc32`` and, with ``with_ids``, the ``ids``."""
    stored = spark.read.parquet(path)

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids, lengths = decode_shard(row.ids), np.asarray(row.lengths, dtype=np.int64)
                starts = np.cumsum(lengths) - lengths
                own = [ids[a:a + n] for a, n in zip(starts, lengths)]
                out = pd.DataFrame({"doc_id": pd.array(row.doc_ids, dtype="Int64"), "start": row.before + starts,
                                    "n_tokens": lengths, "ids_crc32": [zlib.crc32(o.tobytes()) for o in own]})
                yield out.assign(ids=[o.astype(np.int32) for o in own]) if with_ids else out

    # Ids before a shard: sums per file first, so that no window spans all shards.
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)
    sizes = stored.select("file", "shard", size.alias("size"))
    up_to_here = lambda w: F.coalesce(F.sum("size").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = sizes.groupBy("file").agg(F.sum("size").alias("size")) \
        .select("file", up_to_here(Window.orderBy("file")).alias("before_file"))
    places = sizes.select("file", "shard", up_to_here(Window.partitionBy("file").orderBy("shard")).alias("in_file")) \
        .join(files, "file").select("file", "shard", (F.col("in_file") + F.col("before_file")).alias("before"))
    return stored.join(places, ["file", "shard"]).select("doc_ids", "lengths", "ids", "before").mapInPandas(
        documents, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids)


def token_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of every document, read them back and describe each document."""
    path = scratch_path(spark, "token-files")
    write_token_files(load(spark, folder, "documents"), path)
    return read_token_files(spark, path, with_ids=False)
