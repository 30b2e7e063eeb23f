"""Toxicity: logistic regression over hashed word n-grams, trained by FTRL-proximal.

Features are single words, pairs of neighbours and pairs with one word between
them, each hashed to a slot and counted once per document. FTRL keeps its own
learning rate for every slot and sets weights without enough evidence to exactly
zero, so the model that travels to the executors is a short list of slots.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlint.llm.text import (ASCII_LOWER, LETTER_OR_DIGIT, Words, buffer_of, column_ref, hash_spans, kept,
                                 map_documents, mix, padded)

#: Slots that features are hashed to.
SLOTS = 1 << 20

#: Labelled rows to train on, at most.
SAMPLE_ROWS = 6000

#: FTRL-proximal (passes, learning rate, L1 strength): first to select slots,
#: then to fit the few that are left without holding their weights down.
SELECT, REFIT = (4, 0.3, 15.0), (40, 1.0, 0.5)
BETA, L2 = 1.0, 0.1


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(document, slot) of all features of each text, repeats included.

    Words are A-Z in lower case, and end at any other ASCII character than
    letters and digits. Features do not reach across documents.
    """
    raw, offsets = buffer_of(texts)
    data = padded(raw, ASCII_LOWER)
    words = Words(data, offsets, LETTER_OR_DIGIT)
    hashes = hash_spans(data, words.starts, words.lengths)
    docs, slots = [words.doc], [mix(hashes)]
    for gap in (1, 2):
        near = np.flatnonzero(words.doc[gap:] == words.doc[:-gap]) if len(hashes) > gap else np.zeros(0, int)
        docs.append(words.doc[near])
        slots.append(mix(mix(hashes[near] + np.uint64(gap)) + hashes[near + gap]))
    return np.concatenate(docs), (np.concatenate(slots) % np.uint64(SLOTS)).astype(np.int64)


def _slots_of(texts: pa.Array) -> dict:
    docs, slots = features(texts)
    pairs = np.unique(docs * SLOTS + slots)
    bounds = np.searchsorted(pairs, np.arange(len(texts) + 1) * SLOTS)
    return {"slots": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(pairs % SLOTS, pa.int32()))}


def train(rows: list[np.ndarray], labels: np.ndarray) -> tuple[dict[int, float], float]:
    """Non-zero weights by slot, and the bias."""
    chosen = np.zeros(SLOTS, bool)
    chosen[list(ftrl(rows, labels, *SELECT)[0])] = True
    return ftrl([r[chosen[r]] for r in rows], labels, *REFIT)


def ftrl(rows: list[np.ndarray], labels: np.ndarray, passes: int, alpha: float, l1: float,
         beta: float = BETA, l2: float = L2) -> tuple[dict[int, float], float]:
    """FTRL-proximal over the rows' slots, each row's label 0 or 1."""
    z, n = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)
    strength = np.full(SLOTS + 1, l1)
    strength[SLOTS] = 0

    def weights(at):
        own = z[at]
        pull = np.sign(own) * np.maximum(np.abs(own) - strength[at], 0)
        return -pull / ((beta + np.sqrt(n[at])) / alpha + l2)

    order = np.random.default_rng(11)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            at = np.append(rows[i], SLOTS)
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[i]
            z[at] += slope - (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / alpha * w
            n[at] += slope * slope
    final = weights(np.arange(SLOTS + 1))
    return {int(s): float(final[s]) for s in np.flatnonzero(final[:SLOTS])}, float(final[SLOTS])


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text", label: str = "toxic",
        sample_rows: int = SAMPLE_ROWS) -> tuple[dict[int, float], float]:
    """A model from at most ``sample_rows`` of the labelled rows given.

    The sample is the same on every run: the ids with the smallest hashes.
    Without labelled rows every text scores one half.
    """
    chosen = (labels.select(column_ref(id_column).alias("id"), column_ref(label).alias("label"))
              .dropna().dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(sample_rows))
    sample = docs.select(column_ref(id_column).alias("id"), column_ref(text).alias("text")).join(F.broadcast(chosen), "id")
    rows = (map_documents(sample, "text", ["id", "label"], _slots_of,
                          T.StructType([T.StructField("slots", T.ArrayType(T.IntegerType()))]))
            .groupBy("row.id").agg(F.first("row.label").alias("label"), F.first("slots").alias("slots"))
            .orderBy("id").toArrow())
    found = rows["slots"].combine_chunks()
    values, bounds = found.values.to_numpy(), found.offsets.to_numpy()
    return train([values[a:b].astype(np.int64) for a, b in zip(bounds[:-1], bounds[1:])],
                 rows["label"].to_numpy().astype(float))


def score_texts(docs: DataFrame, model: tuple[dict[int, float], float], keep: list[str], text: str = "text") -> DataFrame:
    """Struct ``row`` with the columns ``keep``, and ``score``, 0 to 1.

    A null or empty text scores by the bias alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    ready = []

    def compute(texts: pa.Array) -> dict:
        weights, bias = shared.value
        if not ready:
            table = np.zeros(SLOTS)
            table[list(weights)] = list(weights.values())
            ready.append(table)
        docs, slots = features(texts)
        known = ready[0][slots] != 0
        pairs = np.unique(docs[known] * SLOTS + slots[known])
        total = bias + np.bincount(pairs // SLOTS, ready[0][pairs % SLOTS], minlength=len(texts))
        return {"score": 1 / (1 + np.exp(-np.clip(total, -35, 35)))}

    return map_documents(docs, text, keep, compute, T.StructType([T.StructField("score", T.DoubleType())]))


def fold(id_column: Column, folds: int) -> Column:
    """The remainder that assigns a document to training or to held-out rows."""
    return F.crc32(id_column.cast("string").cast("binary")) % folds


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from four fifths of the labels."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(fold(F.col("doc_id"), 5) != 0)
    scored = score_texts(docs, fit(docs, labels), ["doc_id"])
    return scored.select(*kept(scored, ["doc_id"]), (fold(F.col("row.doc_id"), 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
