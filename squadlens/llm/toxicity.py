"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, letters of other alphabets that look like Latin ones,
and digits written for letters. The lexicon holds words and word beginnings that labelled
documents show to be toxic, each with a weight. One Aho-Corasick automaton finds all
entries in one pass over a text; phrases known to be harmless cancel the entries within
them. The sum of weights is normalised by the length of the text and turned into a
probability.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squadlens.llm.tables import bound, crc32_of_id, load, text_of

#: Labelled documents of each class that the lexicon is learned from, at most.
SAMPLE = {1: 2000, 0: 6000}
STEM_LENGTHS = range(3, 9)
MIN_WEIGHT = 3.0

#: Letters that look like Latin ones, and digits written for letters.
LOOKALIKES = {"а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ѕ": "s", "ј": "j",
              "к": "k", "м": "m", "т": "t", "в": "b", "н": "h", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ο": "o",
              "ρ": "p", "τ": "t", "υ": "u", "ν": "v", "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t"}
#: Harmless phrases with words that are toxic elsewhere.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "pond scum", "pathetic fallacy", "sore loser")


class _Folding(dict):
    """A translation table that fills itself: letters stay or are replaced, all else is a space."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        self[code] = LOOKALIKES.get(char, char if char.isalpha() else " ")
        return self[code]


_FOLDING = _Folding()


def fold(text: str | None) -> str:
    """The text as words parted by single spaces, with a space at both ends."""
    return f" {' '.join((text or '').lower().translate(_FOLDING).split())} "


@dataclass(frozen=True)
class Lexicon:
    """Weighted entries, harmless phrases and the line that turns a rate into log-odds."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    slope: float = 1.0
    intercept: float = 0.0

    def rates(self, texts: Iterator[str | None]) -> np.ndarray:
        """The summed weight of the entries in each text, per word, on a log scale."""
        import ahocorasick
        automaton = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            automaton.add_word(entry, (len(entry), weight))
        for phrase in self.exceptions:
            automaton.add_word(fold(phrase), (len(fold(phrase)), None))
        automaton.make_automaton()
        out = []
        for text in texts:
            folded, found, harmless = fold(text), {}, []
            for end, (length, weight) in automaton.iter(folded):
                start = end - length + 1
                if weight is None:
                    harmless.append((start, end))
                else:  # a word counts once, by its heaviest entry
                    found[start] = max(weight, found.get(start, 0.0))
            total = sum(w for at, w in found.items() if not any(a <= at < b for a, b in harmless))
            out.append(math.log1p(1000 * total / (folded.count(" ") + 20)))
        return np.array(out)


#: Scores every text 0.
NOTHING_LEARNED = Lexicon({}, slope=0.0, intercept=-math.inf)


def _terms(text: str | None) -> set[str]:
    words = set(fold(text).split())
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in STEM_LENGTHS if len(w) >= n}


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), 500):
            part = batch.iloc[start:start + 500]
            counts = {y: Counter(t for text in part["text"][part["toxic"] == y] for t in _terms(text)) for y in (0, 1)}
            terms = list(counts[0] | counts[1])
            yield pd.DataFrame({"term": terms, "toxic": [counts[1][t] for t in terms],
                                "clean": [counts[0][t] for t in terms]})


def labelled_sample(docs: DataFrame, labels: DataFrame, sizes: dict[int, int] = SAMPLE) -> DataFrame:
    """Texts with labels: a bounded number of each class, chosen by a hash of the id.

    Of documents that share their smallest five-word run, which near copies do, the first
    by text stays, so that no group of copies passes for many witnesses.
    """
    known = labels.where(F.col("doc_id").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    picked = None
    for label, size in sizes.items():
        part = known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
        picked = part if picked is None else picked.unionByName(part)
    words = F.split(F.lower(text_of()), r"\s+")
    smallest = bound(words, lambda w: F.array_min(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(w) - 4, F.lit(1))), lambda at: F.xxhash64(F.slice(w, at, 5)))))
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id") \
        .select("toxic", text_of().alias("text"), smallest.alias("smallest")) \
        .groupBy("toxic", "smallest").agg(F.min("text").alias("text"))


def learn_lexicon(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Learn entries, weights and calibration from labelled documents.

    An entry is taken when more toxic documents hold it than chance explains for any of
    the candidates; all that pass are taken, and the size of the sample bounds their number. Where nothing can be learned, for want of labels of both classes or of
    entries, the lexicon is empty and all scores are 0: no text is known to be toxic.
    """
    sample = labelled_sample(docs, labels).select("toxic", "text").persist()
    size = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = size.get(1, 0), size.get(0, 0)
    if not toxic or not clean:
        sample.unpersist()
        return NOTHING_LEARNED
    terms = sample.mapInPandas(_count_terms, "term string, toxic long, clean long") \
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where("toxic > 1")
    share, base = F.col("toxic") / (F.col("toxic") + F.col("clean")), toxic / (toxic + clean)
    weight = F.log((F.col("toxic") + 0.5) / (toxic + 1) / ((F.col("clean") + 0.5) / (clean + 1)))
    # Log-likelihood ratio against the share of toxic documents in the sample.
    surprise = F.col("toxic") * F.log(share / base) + F.when(F.col("clean") > 0, F.col("clean") * F.log(
        (1 - share) / (1 - base))).otherwise(0.0)
    best = terms.select("term", weight.alias("weight"), surprise.alias("surprise")) \
        .where((F.col("weight") >= MIN_WEIGHT) & (F.col("surprise") >= math.log(300 * (toxic + clean)) + 3)) \
        .orderBy("term").collect()
    if not best:
        sample.unpersist()
        return NOTHING_LEARNED
    lexicon = Lexicon({r["term"]: r["weight"] for r in best})

    def rated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "rate": lexicon.rates(batch["text"])})

    points = sample.mapInPandas(rated, "toxic int, rate double").toPandas()
    sample.unpersist()
    slope, intercept = _logistic(points["rate"].to_numpy(), points["toxic"].to_numpy())
    return Lexicon(lexicon.weights, slope=slope, intercept=intercept)


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01, steps: int = 50) -> tuple[float, float]:
    """Logistic regression on one feature by Newton's method."""
    design, beta = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    weight = 1 / len(y)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (weight * (p - y)) + ridge * beta / 10
        hessian = (design.T * (weight * p * (1 - p))) @ design + ridge / 10 * np.eye(2)
        beta = beta - np.linalg.solve(hessian, gradient)
    return float(beta[0]), float(beta[1])


def toxicity_of(text: Column, lexicon: Lexicon) -> Column:
    """The probability that a text is toxic; missing and empty texts get that of a text
    without any entry."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        odds = lexicon.slope * lexicon.rates(texts) + lexicon.intercept
        return pd.Series(1 / (1 + np.exp(-odds)))

    return score(text)


def drop_toxic(docs: DataFrame, lexicon: Lexicon, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` with a toxicity below ``limit``, all columns unchanged.
    Repeated rows are judged each."""
    return docs.where(toxicity_of(F.col("text"), lexicon) < limit)


def held_out_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; a fifth of the documents takes no part in learning."""
    docs, labels = load(spark, folder, "documents"), load(spark, folder, "labels")
    held_out = F.pmod(crc32_of_id(), F.lit(5)) == 0
    lexicon = learn_lexicon(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_of(F.col("text"), lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
