"""Quality classifier: the nearest labelled texts vote on each document.

Texts become vectors of hashed character trigrams, weighted by how rare they
are, and one more term for words that repeat the word before. They are reduced
to a few latent dimensions by a singular value decomposition of the labelled
sample. The labelled vectors are broadcast; every document's cosine with all of
them is computed exactly, block by block, and the labels of the nearest ones
count by their similarity.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlint.llm.text import (NOT_SPACE, Words, buffer_of, column_ref, hash_spans, kept, map_documents,
                                 padded)

#: Trigrams are hashed to so many terms; one more counts words said twice in a row.
TRIGRAMS = 1 << 12
TERMS = TRIGRAMS + 1

#: Weight of that last term, which has to stand up to hundreds of trigrams.
REPEAT_WEIGHT = 10
DIMENSIONS = 48
NEIGHBOURS = 15

#: Labelled rows that are broadcast as voters, at most.
SAMPLE_ROWS = 3000

_BLOCK_DOCS = 512


def term_counts(texts: pa.Array) -> np.ndarray:
    """How often each term occurs in each text, as float32 rows.

    Terms are three bytes in a row, with digits taken as equal; they do not
    reach across documents.
    """
    raw, offsets = buffer_of(texts)
    whole = padded(raw)
    words = Words(whole, offsets, NOT_SPACE)
    hashes = hash_spans(whole, words.starts, words.lengths)
    again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (words.doc[1:] == words.doc[:-1]))
    counts = np.zeros((len(texts), TERMS), np.float32)
    data = np.where((raw >= 48) & (raw < 58), np.uint8(48), raw).astype(np.uint32)
    if len(data) < 3:
        return counts
    code = ((data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761)) >> np.uint32(20)
    for i in np.flatnonzero(np.diff(offsets) > 2):
        counts[i] = np.bincount(code[offsets[i]:offsets[i + 1] - 2], minlength=TERMS)
    counts[:, TRIGRAMS] = np.bincount(words.doc[again], minlength=len(texts))
    return counts


def _sparse_counts(texts: pa.Array) -> dict:
    """The counts of a sample's texts, as the bytes of (term, count) pairs."""
    rows = term_counts(texts)
    return {"terms": pa.array([np.column_stack([at := np.flatnonzero(r), r[at]]).astype("<u4").tobytes() for r in rows],
                              pa.binary())}


class Voters:
    """Labelled texts in latent space."""

    def __init__(self, counts: np.ndarray, labels: np.ndarray, dimensions: int = DIMENSIONS):
        self.labels = labels.astype(np.float32)
        self.rarity = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
        self.rarity[TRIGRAMS] *= REPEAT_WEIGHT
        weighted = self._weigh(counts)
        # a random projection, sharpened by two passes over the data, spans the leading directions
        width = min(dimensions + 16, *weighted.shape) if len(counts) else 0
        basis = np.random.default_rng(5).standard_normal((weighted.shape[0], width)).astype(np.float32)
        for _ in range(2):
            basis = weighted @ np.linalg.qr(weighted.T @ basis)[0]
        basis = np.linalg.qr(weighted.T @ basis)[0]
        turned = np.linalg.svd(weighted @ basis, full_matrices=False)[2] if width else np.zeros((0, 0), np.float32)
        self.axes = (basis @ turned.T)[:, :dimensions].astype(np.float32)
        self.vectors = self._unit(weighted @ self.axes)

    def _weigh(self, counts: np.ndarray) -> np.ndarray:
        return self._unit(np.log1p(counts) * self.rarity)

    @staticmethod
    def _unit(rows: np.ndarray) -> np.ndarray:
        return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)

    def vote(self, counts: np.ndarray, neighbours: int = NEIGHBOURS) -> np.ndarray:
        """Share of label 1 among each row's nearest voters, by similarity.

        A row that resembles no voter gets the share among all of them.
        """
        prior = float(self.labels.mean()) if len(self.labels) else 0.5
        if not len(self.labels):
            return np.full(len(counts), prior)
        near = self._unit(self._weigh(counts) @ self.axes) @ self.vectors.T
        k = min(neighbours, near.shape[1])
        best = np.argpartition(near, near.shape[1] - k, axis=1)[:, -k:]
        weight = np.maximum(np.take_along_axis(near, best, 1), 0).astype(np.float64) ** 4
        return np.clip(((weight * self.labels[best]).sum(1) + 1e-6 * prior) / (weight.sum(1) + 1e-6), 0, 1)


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text", label: str = "quality",
        sample_rows: int = SAMPLE_ROWS) -> Voters:
    """Voters from at most ``sample_rows`` of the labelled rows given: those
    whose ids have the smallest hashes, so every run has the same."""
    chosen = (labels.select(column_ref(id_column).alias("id"), column_ref(label).alias("label"))
              .dropna().dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(sample_rows))
    sample = docs.select(column_ref(id_column).alias("id"), column_ref(text).alias("text")).join(F.broadcast(chosen), "id")
    rows = (map_documents(sample, "text", ["id", "label"], _sparse_counts,
                          T.StructType([T.StructField("terms", T.BinaryType())]))
            .groupBy("row.id").agg(F.first("row.label").alias("label"), F.first("terms").alias("terms"))
            .orderBy("id").collect())
    counts = np.zeros((len(rows), TERMS), np.float32)
    for i, row in enumerate(rows):
        pairs = np.frombuffer(row["terms"], "<u4").reshape(-1, 2)
        counts[i, pairs[:, 0]] = pairs[:, 1]
    return Voters(counts, np.array([r["label"] for r in rows], np.float32))


def score_texts(docs: DataFrame, voters: Voters, keep: list[str], text: str = "text") -> DataFrame:
    """Struct ``row`` with the columns ``keep``, and ``score``, 0 to 1.

    Null and empty texts resemble nothing and get the voters' mean label.
    """
    shared = docs.sparkSession.sparkContext.broadcast(voters)

    def compute(texts: pa.Array) -> dict:
        parts = [shared.value.vote(term_counts(texts.slice(i, _BLOCK_DOCS))) for i in range(0, len(texts), _BLOCK_DOCS)]
        return {"score": np.concatenate(parts).astype(np.float64)}

    return map_documents(docs, text, keep, compute, T.StructType([T.StructField("score", T.DoubleType())]))


def quality_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from two thirds of the labels."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    fold = lambda c: F.crc32(c.cast("string").cast("binary")) % 3
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(fold(F.col("doc_id")) != 1)
    scored = score_texts(docs, fit(docs, labels), ["doc_id"])
    return scored.select(*kept(scored, ["doc_id"]), (fold(F.col("row.doc_id")) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
