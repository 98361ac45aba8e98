"""Packing of tokenized documents into training sequences of a fixed length.

Documents differ only in length here, so the whole problem is the histogram of lengths,
which has no more rows than a sequence has tokens. A linear program over configurations
(sets of lengths that fit one sequence) is solved by multiplicative weights: a length's
price falls as it gets covered, and dynamic programming finds the configuration worth
most at current prices. The fractional solution is rounded down, and what remains is
packed fullest sequence first. The plan is then applied to the pieces by their rank
within their length.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squadlens.llm.tables import load
from squadlens.llm.tokens import encoder
from squadlens.session import stored

SEQUENCE_TOKENS = 1024
END_ID = 2
PIECES = "piece int, start long, length long, ids_crc32 long"


def tokenized_pieces(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                     with_ids: bool = False) -> DataFrame:
    """Tokenize texts, end each with ``end_id`` and cut those longer than ``capacity``.

    Of a cut document the first piece may be shorter, all others are full. Returns
    ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``, with ``with_ids`` also
    the ``ids``. A missing text is an empty one and gives the end id alone.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part, rows = batch.iloc[at:at + 500], []
                for doc_id, ids in zip(part["doc_id"], encoder(vocabulary).encode(part["text"])):
                    ids, start = ids + end, 0
                    total = len(ids) // 4
                    stop = (total - 1) % capacity + 1
                    while start < total:
                        own = ids[4 * start:4 * stop]
                        rows.append((doc_id, -(-start // capacity), start, stop - start, zlib.crc32(own))
                                    + ((np.frombuffer(own, "<u4").astype(np.int32),) if with_ids else ()))
                        start, stop = stop, stop + capacity
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]
                                   + ["ids"] * with_ids)

    return docs.select("doc_id", "text").mapInPandas(
        cut, f"doc_id {id_type}, {PIECES}" + ", ids array<int>" * with_ids)


def best_configuration(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> Counter:
    """The lengths worth most together in one sequence, by knapsack dynamic programming."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = np.searchsorted(lengths, room, side="right")
        best[room] = best[room - 1]
        if fits:
            worth = best[room - lengths[:fits]] + prices[:fits]
            top = int(worth.argmax())
            if worth[top] > best[room]:
                best[room], choice[room] = worth[top], top
    taken, room = Counter(), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            taken[int(choice[room])] += 1
            room -= int(lengths[choice[room]])
    return taken


def fractional_plan(lengths: np.ndarray, counts: np.ndarray, capacity: int, rounds: int = 600,
                    step: float = 0.5, rate: float = 0.3) -> dict[tuple, float]:
    """Solve the configuration linear program approximately by multiplicative weights.

    Each round takes the configuration worth most, in an amount that covers ``step`` of
    its scarcest length, and lowers the prices of what it covers. Returns configurations
    with the number of sequences for each, scaled so that no length is used more often
    than it occurs.
    """
    prices, covered, plan = lengths / capacity, np.zeros(len(lengths)), Counter()
    for _ in range(rounds):
        taken = best_configuration(lengths, prices, capacity)
        at, used = np.array(list(taken)), np.array(list(taken.values()))
        amount = step * (counts[at] / used).min()
        plan[tuple(sorted(taken.items()))] += amount
        share = amount * used / counts[at]
        covered[at] += share
        prices[at] *= np.exp(-rate * share)
    return {configuration: amount / covered.max() for configuration, amount in plan.items()}


def plan_sequences(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, list[int]]]:
    """Pack a histogram of lengths: a list of (copies, lengths in the sequence)."""
    lengths = np.array(sorted(n for n, count in histogram.items() if count), dtype=int)
    if not len(lengths):
        return []
    left = np.array([histogram[n] for n in lengths], dtype=np.int64)
    plan = []

    def take(taken: dict[int, int], copies: int) -> None:
        at = np.array(list(taken))
        left[at] -= copies * np.array(list(taken.values()))
        plan.append((copies, [int(lengths[i]) for i, n in sorted(taken.items(), reverse=True) for _ in range(n)]))

    for configuration, amount in fractional_plan(lengths, left.astype(float), capacity).items():
        if int(amount):
            take(dict(configuration), int(amount))
    while left.any():
        # The fullest sequence that the rest allows, built around its longest piece.
        longest = int(np.flatnonzero(left)[-1])
        taken, room = Counter({longest: 1}), capacity - int(lengths[longest])
        free = left.copy()
        free[longest] -= 1
        for i in _fullest(lengths, free, room):
            taken[i] += 1
        take(taken, int(min(left[i] // n for i, n in taken.items())))
    return plan


def _fullest(lengths: np.ndarray, left: np.ndarray, room: int) -> list[int]:
    """Indices of available lengths that fill ``room`` as far as possible."""
    # reached[r]: the last length used to fill exactly r, found from long to short ones.
    reached = np.full(room + 1, -1)
    reached[0] = len(lengths)
    for i in range(int(np.searchsorted(lengths, room, side="right")) - 1, -1, -1):
        size = int(lengths[i])
        for _ in range(min(int(left[i]), room // size)):
            new = (reached[size:] < 0) & (reached[:-size] >= 0)
            if not new.any():
                break
            reached[size:][new] = i
        if reached[room] >= 0:
            break
    at, out = int(np.flatnonzero(reached >= 0)[-1]), []
    while at > 0:
        out.append(int(reached[at]))
        at -= int(lengths[reached[at]])
    return out


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` up to ``capacity``.

    Offsets within a sequence are gapless from 0. Repeated rows are packed each.
    """
    spark = pieces.sparkSession
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_sequences(histogram, capacity)
    slots: dict[int, list[tuple[int, int, int]]] = {}
    filled, sequence = Counter(), 0
    for copies, members in plan:
        offset = 0
        for length in members:
            slots.setdefault(length, []).append((filled[length], sequence, offset))
            filled[length] += copies
            offset += length
        sequence += copies
    table = {length: np.array(rows, dtype=np.int64) for length, rows in slots.items()}

    # Rank pieces within their length bucket by bucket: one length may hold most pieces.
    buckets = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    dealt = pieces.withColumn("__bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("length", "__bucket").count() \
        .select("length", "__bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__before"))
    within = Window.partitionBy("length", "__bucket").orderBy("doc_id", "piece", "ids_crc32")
    ranked = dealt.withColumn("__rank", F.row_number().over(within)).join(offsets, ["length", "__bucket"]) \
        .withColumn("__rank", F.col("__rank") + F.col("__before") - 1)
    out = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    kinds = ", ".join(f"`{c}` {pieces.schema[c].dataType.simpleString()}" for c in out)

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            places = np.zeros((len(batch), 2), dtype=np.int64)
            ranks, lengths = batch["__rank"].to_numpy(), batch["length"].to_numpy()
            for length in np.unique(lengths):
                rows, own = table[int(length)], lengths == length
                slot = rows[np.searchsorted(rows[:, 0], ranks[own], side="right") - 1]
                places[own, 0] = slot[:, 1] + ranks[own] - slot[:, 0]
                places[own, 1] = slot[:, 2]
            yield batch[out].assign(sequence_id=places[:, 0], offset=places[:, 1])

    return ranked.select(*out, "__rank").mapInPandas(placed, f"{kinds}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = SEQUENCE_TOKENS,
                   with_ids: bool = False) -> DataFrame:
    """Tokenize ``docs`` and pack them into as few sequences as the plan finds.

    ``vocabulary`` is a file of the tokenizers library; without it, ``byte_bpe_50k.json``
    in the folder that ``TOKENIZER_DIR`` names. Columns: see ``tokenized_pieces`` and
    ``pack_pieces``.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_pieces(stored(tokenized_pieces(docs, vocabulary, capacity, with_ids=with_ids), "pieces"), capacity)


def packed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences of 1024 tokens."""
    return pack_documents(load(spark, folder, "documents"))
