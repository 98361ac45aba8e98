"""Stretches of text that repeat the same words over and over.

A run is a stretch of words that repeats with a smallest period at least three times and
that no word beside it continues. Its start and the place one period later begin the same
words, as many as the run has but for one period, with different words before and after
them. So runs are the maximal pairs of places whose distance is small enough for the
length of what they share, and nothing has to be extended.

The pairs come from the tree of intervals in the suffix array that share a prefix, walked
from the leaves up. Places in different children of an interval have different words
after what they share; places of different classes (by the word on their left) have
different words before it.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST, REPEATS = 24, 3
BATCH_BYTES = 8 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


def least_shared(shortest: int, repeats: int) -> int:
    """The fewest words that a run's start and the place one period later share."""
    return -(-shortest * (repeats - 1) // repeats)


def suffix_order(words: np.ndarray) -> np.ndarray:
    """Places in the order of the words from them on, by doubling the sorted length."""
    rank, step = np.unique(words, return_inverse=True)[1], 1
    while True:
        beyond = np.zeros(len(rank), np.int64)
        beyond[:-step] = rank[step:] + 1
        distinct, rank = np.unique(rank * (len(rank) + 1) + beyond, return_inverse=True)
        if len(distinct) == len(rank):
            return np.argsort(rank)
        step *= 2


def shared_prefixes(words: list[int], order: list[int]) -> list[int]:
    """For each place in suffix order, how many words it shares with the one before."""
    rank, out, same = [0] * len(order), [0] * len(order), 0
    for at, place in enumerate(order):
        rank[place] = at
    for place, at in enumerate(rank):
        if not at:
            same = 0
            continue
        other = order[at - 1]
        longest = len(words) - max(place, other)
        while same < longest and words[place + same] == words[other + same]:
            same += 1
        out[at] = same
        same = max(0, same - 1)
    return out


def runs_of(words: np.ndarray, shortest: int = SHORTEST, repeats: int = REPEATS) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, in order; ``repeats`` is 3 at least."""
    if repeats < 3:
        raise ValueError("a run must repeat three times at least")
    if len(words) < shortest:
        return []
    order = suffix_order(words).tolist()
    words = words.tolist()
    prefixes = shared_prefixes(words, order)
    least = least_shared(shortest, repeats)
    left = [None] + words
    found: dict[tuple[int, int], int] = {}

    def merged(held: list[int], more: list[int], shared: int) -> list[int]:
        """The places of two children of an interval, after reporting the pairs between them.

        What occurs twice within half its length occurs there at equal steps. Of such a
        row of places all but the first have the same class, and all but the last the
        same child, so only the outermost places within reach can make a maximal pair.
        """
        if len(held) < len(more):
            held, more = more, held
        reach = shared // (repeats - 1)
        for place in more:
            low, high = bisect_left(held, place - reach), bisect_right(held, place + reach) - 1
            if low > high:
                continue
            for other in (held[low], held[high]):
                period = abs(place - other)
                if left[place] != left[other] and shared + period >= shortest:
                    run = (min(place, other), shared + period)
                    found[run] = min(period, found.get(run, period))
        if len(more) * 16 > len(held):
            return sorted(held + more)
        for place in more:
            insort(held, place)
        return held

    open_intervals: list[tuple[int, list[int]]] = []
    for at in range(1, len(order) + 1):
        shared = prefixes[at] if at < len(order) else 0
        if shared < least:
            shared = 0  # no pair of a run shares so little: the tree starts anew
            if not open_intervals:
                continue
        child = [order[at - 1]]
        while open_intervals and open_intervals[-1][0] >= shared:
            length, places = open_intervals.pop()
            child = merged(places, child, length)
            if length == shared:
                break
        if shared:
            open_intervals.append((shared, child))
    return sorted((start, length, period) for (start, length), period in found.items())


def may_have_runs(words: np.ndarray, sizes: np.ndarray, least: int) -> np.ndarray:
    """Of texts given by their words in a row, which ones hold some ``least`` words twice."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    if len(words) < least:
        return np.zeros(len(sizes), bool)
    mixed, width = words.astype(np.uint64) * _MIX, 1
    while width < least:
        gap = min(width, least - width)
        mixed = (mixed[:-gap] ^ (mixed[:-gap] >> np.uint64(29))) * _MIX + mixed[gap:]
        width += gap
    within = owner[:len(mixed)] == owner[least - 1:]
    mixed, owner = mixed[within], owner[:len(mixed)][within]
    mixed = (mixed ^ (mixed >> np.uint64(31))) * _MIX + owner.astype(np.uint64)
    order = np.argsort(mixed)
    again = mixed[order[1:]] == mixed[order[:-1]]
    return np.bincount(owner[order[1:][again]], minlength=len(sizes)) > 0


def find_runs(docs: DataFrame, shortest: int = SHORTEST, repeats: int = REPEATS) -> DataFrame:
    """The runs of every text and the text without their repetitions.

    Words are what ASCII white space parts. Returns ``doc_id``, ``runs`` (``start`` and
    ``length`` in words from 0, and ``period``; by start, then period) and ``collapsed``:
    the words joined by one space, without those that stand in a run after its first
    period. Missing and empty texts have no runs and an empty ``collapsed``. Every row is
    treated alone, also one that repeats another or has no id. Other columns are not used.
    """
    least = least_shared(shortest, repeats)

    def search(texts: list[str | None]) -> Iterator[tuple[list[tuple[int, int, int]], str]]:
        parted = [(t or "").encode("utf-8", "ignore").split() for t in texts]
        numbers: dict[bytes, int] = {}
        words = np.array([numbers.setdefault(w, len(numbers)) for own in parted for w in own], np.int64)
        sizes = np.array([len(own) for own in parted], np.int64)
        ends = np.cumsum(sizes)
        for own, end, likely in zip(parted, ends, may_have_runs(words, sizes, least)):
            runs = runs_of(words[end - len(own):end], shortest, repeats) if likely else []
            if runs:
                gone = np.zeros(len(own), bool)
                for start, length, period in runs:
                    gone[start + period:start + length] = True
                own = [own[i] for i in np.flatnonzero(~gone)]
            yield runs, b" ".join(own).decode("utf-8")

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Few texts at a time, so that memory does not depend on how long they are.
            part = np.cumsum(batch["text"].str.len().fillna(0)) // BATCH_BYTES
            for _, own in batch.groupby(part.to_numpy(), sort=False):
                found = list(search([None if pd.isna(t) else t for t in own["text"]]))
                yield pd.DataFrame({"doc_id": pd.array(own["doc_id"], dtype="Int64"), "runs": [
                    [{"start": s, "length": n, "period": p} for s, n, p in runs] for runs, _ in found],
                    "collapsed": [text for _, text in found]})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        describe, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the one with most repetitions (the first and then
    the shortest period among equals), and digests of all runs and of the collapsed text."""
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        (r.length / r.period).alias("exponent"), (-r.start).alias("sooner"), (-r.period).alias("shorter"),
        r.length.alias("length"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period)), "\n")
    return find_runs(docs).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.sooner")).alias("start"), "best.length",
        (-F.col("best.shorter")).alias("period"),
        F.expr("1000 * best.length div -best.shorter").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
