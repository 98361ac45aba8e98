"""Language identification with averaged subword embeddings.

The 2- to 4-byte runs of a text are hashed to buckets. Each bucket has an embedding; a
text is the average of its buckets' embeddings, and a linear softmax gives the language.
Both are trained by stochastic gradient descent. A temperature calibrates the
probabilities on held-back rows, and a threshold says which predictions to trust.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadlens.llm.tables import crc32_of_id, load, text_of

BUCKETS = 1 << 16
DIMENSIONS = 16
ORDERS = (2, 3, 4)
#: Labelled documents to learn from, at most.
SAMPLE_ROWS = 3000
PIECE_BYTES = 1 << 20
TRUSTED_ACCURACY = 0.99
_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def letters(text: str) -> bytes:
    """Lower-case UTF-8 with every run of other ASCII characters as one space."""
    return b" " + b" ".join(text.lower().encode("utf-8", "ignore").translate(_LETTERS).split()) + b" "


def buckets(data: bytes) -> np.ndarray:
    """The bucket of every 2- to 4-byte run, order by order."""
    codes = np.frombuffer(data, np.uint8).astype(np.uint32)
    out, run = [], codes
    for order in range(2, max(ORDERS) + 1):
        run = run[:-1] * np.uint32(257) + codes[order - 1:]
        if order in ORDERS:
            mixed = (run ^ np.uint32(order)) * np.uint32(2654435761)
            out.append(mixed >> np.uint32(16))
    return np.concatenate(out)


@dataclass(frozen=True)
class LanguageModel:
    """``table`` holds each bucket's share of the log-odds of each language."""

    languages: tuple[str, ...]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def logits(self, text: str) -> np.ndarray:
        data, total, runs = letters(text), np.zeros(len(self.languages)), 0
        # Long texts go piece by piece, so that memory stays bounded.
        for at in range(0, len(data), PIECE_BYTES):
            piece = data[at:at + PIECE_BYTES + max(ORDERS) - 1]
            if len(piece) >= max(ORDERS):
                counts = np.bincount(buckets(piece), minlength=BUCKETS) if len(piece) > BUCKETS else None
                found = buckets(piece) if counts is None else None
                total += self.table[found].sum(axis=0) if counts is None else counts @ self.table
                runs += len(ORDERS) * len(piece)
        return total / max(runs, 1) + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and probability; ``und`` and 0 for a text without letters, and for every
        text when no language was learned."""
        if not self.languages or not text or not any(c.isalpha() for c in text):
            return "und", 0.0
        p = _softmax(self.logits(text) / self.temperature)
        return self.languages[int(p.argmax())], float(p.max())


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def shares_of(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that occur in a text, and the share of its runs in each. Long texts are
    counted piece by piece."""
    data, counts = letters(text), np.zeros(BUCKETS, np.int64)
    for at in range(0, len(data), PIECE_BYTES):
        piece = data[at:at + PIECE_BYTES + max(ORDERS) - 1]
        if len(piece) >= max(ORDERS):
            counts += np.bincount(buckets(piece), minlength=BUCKETS)
    found = np.flatnonzero(counts)
    return found.astype(np.uint16), (counts[found] / (len(ORDERS) * len(data))).astype(np.float32)


def train(texts: list[tuple[np.ndarray, np.ndarray]], langs: list[str], epochs: int = 4, rate: float = 20.0,
          seed: int = 7) -> LanguageModel:
    """Train on the bucket shares of texts with a language each; every tenth text only
    calibrates. Without any text the model knows no language."""
    languages = tuple(sorted(set(langs)))
    if not languages:
        return LanguageModel((), np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    rng = np.random.default_rng(seed)
    embedding = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output, bias = rng.normal(0, 0.1, (len(languages), DIMENSIONS)), np.zeros(len(languages))
    rows = [(found, shares, languages.index(lang)) for (found, shares), lang in zip(texts, langs) if len(found)]
    held, fitted = rows[::10], [r for i, r in enumerate(rows) if i % 10] or rows
    for epoch in range(epochs):
        for i in rng.permutation(len(fitted)):
            found, shares, label = fitted[i]
            hidden = shares @ embedding[found]
            error = _softmax(output @ hidden + bias)
            error[label] -= 1
            step = rate * (1 - epoch / epochs)
            back = (output.T @ error).astype(np.float32)
            output -= 0.05 * step * np.outer(error, hidden)
            bias -= 0.001 * step * error
            embedding[found] -= step * np.outer(shares, back)
    table = embedding @ output.T.astype(np.float32)
    logits = np.array([shares @ table[found] + bias for found, shares, _ in held]).reshape(-1, len(languages))
    truth = np.array([label for *_, label in held], dtype=int)
    if not len(truth):
        return LanguageModel(languages, table, bias)
    loss = lambda t: -np.log(_softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean()
    temperature = min(np.geomspace(0.2, 5, 40), key=loss)
    p = _softmax(logits / temperature)
    sure = np.sort(p.max(axis=1))
    right = p.argmax(axis=1) == truth
    threshold = next((s for s in sure if right[p.max(axis=1) >= s].mean() >= TRUSTED_ACCURACY), 1.0)
    return LanguageModel(languages, table, bias, float(temperature), float(threshold))


def _bucket_shares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        shares = [shares_of(text) for text in batch["text"]]
        yield pd.DataFrame({"lang": batch["lang"], "digest": batch["digest"], "found": [f.tobytes() for f, _ in shares],
                            "shares": [s.tobytes() for _, s in shares]})


def learn_languages(docs: DataFrame, rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Train on the whole texts of at most ``rows`` rows with a ``lang``, chosen by a hash of
    the id. Tasks count the buckets of the texts; only these counts reach the trainer. Where no
    row has a language, the model returns ``und`` for every text."""
    labelled = docs.where(F.col("lang").isNotNull() & (F.trim("text") != ""))
    picked = labelled.select("doc_id", F.xxhash64("doc_id").alias("order")).orderBy("order", "doc_id").limit(rows)
    sample = labelled.join(F.broadcast(picked.select("doc_id").distinct()), "doc_id", "left_semi") \
        .select("lang", "text", F.xxhash64("doc_id", "text").alias("digest")) \
        .mapInPandas(_bucket_shares, "lang string, digest long, found binary, shares binary") \
        .orderBy("digest", "lang").limit(rows).collect()
    texts = [(np.frombuffer(r["found"], np.uint16), np.frombuffer(r["shares"], np.float32)) for r in sample]
    return train(texts, [r["lang"] for r in sample])


def identify_languages(docs: DataFrame, model: LanguageModel, reject: bool = True) -> DataFrame:
    """``doc_id``, ``language``, ``probability`` and ``trusted`` of each row of ``docs``.

    With ``reject``, predictions below the calibrated threshold are returned as ``und``.
    Texts that are missing or have no letter always are. Repeated rows are judged each;
    other columns are not used.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([shared.value.predict(t) for t in batch["text"]], columns=["language", "probability"])
            found["doc_id"] = batch["doc_id"]
            found["trusted"] = (found["probability"] >= shared.value.threshold) & (found["language"] != "und")
            if reject:
                found.loc[~found["trusted"], "language"] = "und"
            yield found[["doc_id", "language", "probability", "trusted"]]

    return docs.select("doc_id", "text").mapInPandas(
        judged, f"doc_id {id_type}, language string, probability double, trusted boolean")


def held_out_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document; a quarter takes no part in learning."""
    docs = load(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.pmod(crc32_of_id(), F.lit(4)) == 2
    found = identify_languages(docs, learn_languages(docs.where(~held_out)), reject=False)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"),
                        F.col("probability").alias("score"), "trusted")
