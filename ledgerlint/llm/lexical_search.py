"""Ranked lexical search: the best documents for each item of a query set.

A document is a vector of impacts, one for each term that some item has; its
score for an item is the sum over the item's terms. The search works as for the
largest entries of a matrix product. Vectors are ordered by length and dealt to
buckets. By the Cauchy-Schwarz inequality no vector scores more than its length
times that of the item, so an item skips all buckets that are too short to reach
its k-th best score so far. In the others its terms are taken by their largest
possible contribution until the rest cannot matter; only documents that may
still reach the k-th best are scored exactly, in integers.

The scores of a bounded sample give each item a k-th best to start from. It saves
work and has no influence on the result. Documents are not shuffled, and the items
are taken in blocks of bounded size, one pass over the documents each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlint.llm.text import ASCII_LOWER, LETTER_OR_DIGIT, Words, blocks, buffer_of, column_ref, padded
from ledgerlint.sources.store import write_snapshot

#: Documents listed for each item.
TOP = 10

#: Bytes of item texts that are searched for in one pass.
ITEM_BYTES = 4 << 20

#: Vectors of a bucket, and impacts among which a task orders them by length.
BUCKET, MAX_IMPACTS = 4096, 1 << 21

#: An item's terms are taken one by one until the others together can add no more
#: than this share of the score that is needed.
REST = 0.25

#: Documents that are looked at first, about.
SAMPLE_ROWS = 20_000

#: Impact of a term: FULL x occurrences / (OCCURRENCE x occurrences + LENGTH x m), where m is
#: 100 for a document of mean length, of which LENGTH_PERCENT grow with its length.
FULL, OCCURRENCE, LENGTH, LENGTH_PERCENT = 1_000_000_000, 1000, 8, 90

_LAST_ID = (1 << 63) - 1


def terms_of(texts: pa.Array) -> tuple[Words, pa.Array]:
    """The terms of each text, A-Z in lower case: runs of letters, digits and
    characters beyond ASCII."""
    raw, offsets = buffer_of(texts)
    data = padded(raw, ASCII_LOWER)
    words = Words(data, offsets, LETTER_OR_DIGIT)
    ends = np.append(0, np.cumsum(words.lengths)).astype(np.int64)
    joined = data[:len(words.inside)][words.inside]
    return words, pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(words.lengths), [None, pa.py_buffer(ends), pa.py_buffer(joined)])


def _item_blocks(items: DataFrame, item: str, text: str, item_bytes: int) -> Iterator[tuple[list, pa.Array, list]]:
    """(names, vocabulary, terms): items in blocks of at most about ``item_bytes``
    of text, with the places of their terms in the sorted vocabulary."""
    rows = items.select(column_ref(item).alias("item"), column_ref(text).cast("string").alias("text")).where("text <> ''")
    total = rows.agg(F.sum(F.octet_length("text"))).head()[0] or 0
    count = -(-2 * total // item_bytes) if total > item_bytes else 1
    for k in range(count):
        part = rows.where(F.pmod(F.xxhash64("item"), F.lit(count)) == k).toArrow()
        words, terms = terms_of(part["text"].combine_chunks() if part.num_rows else pa.array([], pa.string()))
        vocabulary = pc.unique(terms)
        found = pc.index_in(terms, value_set=vocabulary).to_numpy(zero_copy_only=False)
        own: dict = {}
        for name, first, last in zip(part["item"].to_pylist(), words.first[:-1], words.first[1:]):
            own.setdefault(name, set()).update(found[first:last].tolist())
        if len(vocabulary):
            yield list(own), vocabulary, [np.array(sorted(t), np.int64) for t in own.values()]


def count_terms(docs: DataFrame, vocabulary: pa.Array, id_column: str, text: str) -> DataFrame:
    """(id, n, terms, times): the number of all terms of each text, and how often
    it has which terms of the vocabulary, as packed 32-bit integers."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary.to_pylist())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(shared.value, pa.large_binary())
        for batch in batches:
            for block in blocks(batch, "text"):
                words, terms = terms_of(block.column("text"))
                at = pc.index_in(terms, value_set=known)
                some = np.flatnonzero(at.is_valid().to_numpy(zero_copy_only=False))
                code = words.doc[some] * len(known) + at.take(pa.array(some)).to_numpy(zero_copy_only=False)
                code, times = np.unique(code, return_counts=True)
                edges = np.searchsorted(code, np.arange(1, block.num_rows) * len(known))
                pack = lambda values: pa.array([v.tobytes() for v in np.split(values.astype("<i4"), edges)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [block.column("id"), pa.array(words.counts, pa.int64()), pack(code % len(known)), pack(times)],
                    ["id", "n", "terms", "times"])

    rows = docs.select(column_ref(id_column).cast("long").alias("id"), column_ref(text).cast("string").alias("text"))
    return rows.mapInArrow(count, "id long, n long, terms binary, times binary")


def term_weights(counted: DataFrame, size: int) -> tuple[np.ndarray, int, int]:
    """Weight of each term of the vocabulary by how few documents hold it, the
    number of documents with a term, and that of all their terms."""
    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(size, np.int64)
        for batch in batches:
            terms = np.frombuffer(b"".join(batch.column("terms").to_pylist()), "<i4")
            held += np.bincount(terms, minlength=size)
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], ["term", "df"])

    df = np.zeros(size, np.int64)
    for row in counted.select("terms").mapInArrow(holders, "term long, df long").groupBy("term").agg(F.sum("df")).collect():
        df[row[0]] = row[1]
    documents, length = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).head()
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * d + 1))) for d in df.tolist()]
    return np.array(weights, np.int64), documents, length


class Vectors:
    """Some documents' impact vectors, ordered by length and dealt to buckets."""

    def __init__(self, ids: np.ndarray, n: np.ndarray, terms: np.ndarray, times: np.ndarray, sizes: np.ndarray,
                 weights: np.ndarray, documents: int, length: int):
        doc = np.repeat(np.arange(len(ids)), sizes)
        m = 100 - LENGTH_PERCENT + LENGTH_PERCENT * n * documents // max(length, 1)
        times = times.astype(np.int64)
        impact = weights[terms] * (FULL * times // (OCCURRENCE * times + LENGTH * m[doc]))
        norm = np.sqrt(np.bincount(doc, impact.astype(float) ** 2, len(ids)))
        order = np.argsort(-norm, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        #: by place: ids and first impact of each vector; vectors lie behind each other
        self.ids, self.norm = ids[order], norm[order]
        row = np.argsort(place[doc], kind="stable")
        self.term, self.impact = terms[row], impact[row]
        self.first = np.append(0, np.cumsum(sizes[order]))
        self.width = len(weights)

    def buckets(self) -> Iterator[tuple[int, float, tuple]]:
        """(first place, greatest length, impacts by term) of each bucket. The
        last are (where each term starts, places, impacts, greatest of each term)."""
        for a in range(0, len(self.ids), BUCKET):
            b = min(a + BUCKET, len(self.ids))
            part = slice(self.first[a], self.first[b])
            place = np.repeat(np.arange(b - a), np.diff(self.first[a:b + 1]))
            order = np.argsort(self.term[part], kind="stable")
            term, impact = self.term[part][order], self.impact[part][order]
            starts = np.searchsorted(term, np.arange(self.width + 1))
            greatest = np.zeros(self.width, np.int64)
            some = np.flatnonzero(np.diff(starts))
            if len(some):
                greatest[some] = np.maximum.reduceat(impact, starts[some])
            yield a, float(self.norm[a]), (starts, place[order], impact, greatest)

    def scores(self, places: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Exact scores of the vectors at ``places`` for the terms that are True in ``wanted``."""
        sizes = self.first[places + 1] - self.first[places]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(self.first[places] - ends + sizes, sizes)
        own = np.where(wanted[self.term[at]], self.impact[at], 0)
        return np.add.reduceat(own, ends - sizes)


class Best:
    """The best documents of one item so far; equal scores by ascending id."""

    def __init__(self, terms: np.ndarray, width: int, top: int, needed: int):
        self.terms, self.top, self.needed = terms, top, needed
        self.wanted = np.zeros(width, bool)
        self.wanted[terms] = True
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        some = scores >= self.needed
        ids, scores = np.append(self.ids, ids[some]), np.append(self.scores, scores[some])
        order = np.lexsort([ids, -scores])[:self.top]
        self.ids, self.scores = ids[order], scores[order]
        if len(order) == self.top:
            self.needed = max(self.needed, int(self.scores[-1]))

    def search(self, vectors: Vectors, first: int, length: float, lists: tuple) -> None:
        """Look through one bucket."""
        if length * math.sqrt(len(self.terms)) * (1 + 1e-9) < self.needed:
            return
        starts, places, impacts, greatest = lists
        order = self.terms[np.argsort(-greatest[self.terms], kind="stable")]
        rest = np.append(np.cumsum(greatest[order][::-1])[::-1], 0)
        if rest[0] < self.needed:
            return
        taken = int(np.argmax(rest <= self.needed * REST))
        spans = [slice(starts[t], starts[t + 1]) for t in order[:taken].tolist()]
        # sums of integers below 2^53, so these are exact too
        part = np.bincount(np.concatenate([places[s] for s in spans]), np.concatenate([impacts[s] for s in spans]))
        likely = np.flatnonzero((part > 0) & (part + rest[taken] >= self.needed)) + first
        if len(likely):
            self.add(vectors.ids[likely], vectors.scores(likely, self.wanted))


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Counted documents in groups of bounded size."""
    held, size = [], 0
    join = lambda: [np.concatenate(c) for c in zip(*held)]
    for batch in batches:
        terms, times = ([np.frombuffer(v, "<i4") for v in batch.column(c).to_pylist()] for c in ("terms", "times"))
        ids = batch.column("id").fill_null(_LAST_ID).to_numpy()
        n = batch.column("n").to_numpy()
        sizes = np.array([len(t) for t in terms], np.int64)
        group = np.cumsum(sizes) // MAX_IMPACTS
        for rows in np.split(np.arange(len(ids)), np.flatnonzero(np.diff(group)) + 1):
            if len(rows):
                a, b = rows[0], rows[-1] + 1
                held.append((ids[a:b], n[a:b], np.concatenate(terms[a:b]), np.concatenate(times[a:b]), sizes[a:b]))
                size += int(sizes[a:b].sum())
            if size > MAX_IMPACTS:
                yield join()
                held, size = [], 0
    if held:
        yield join()


def best_of_each_task(counted: DataFrame, items: list[np.ndarray], weights: np.ndarray, documents: int, length: int,
                      top: int, needed: list[int]) -> DataFrame:
    """(item, id, score): the ``top`` documents of each task for each item, of
    those that reach the score ``needed``."""
    shared = counted.sparkSession.sparkContext.broadcast((items, weights, needed))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights, needed = shared.value
        best = [Best(terms, len(weights), top, least) for terms, least in zip(items, needed)]
        for group in _gather(batches):
            vectors = Vectors(*group, weights, documents, length)
            for bucket in vectors.buckets():
                for item in best:
                    item.search(vectors, *bucket)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best)), [len(b.ids) for b in best]).astype(np.int64)),
             pa.array(np.concatenate([b.ids for b in best])), pa.array(np.concatenate([b.scores for b in best]))],
            ["item", "id", "score"])

    return counted.mapInArrow(search, "item long, id long, score long")


def _ranked(found: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def search_documents(docs: DataFrame, items: DataFrame, top: int = TOP, id_column: str = "doc_id", text: str = "text",
                     item: str = "item_id", item_text: str = "text", item_bytes: int = ITEM_BYTES,
                     sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """(item, rank, id, score): the ``top`` documents with a score above zero for
    each item, best first, equal scores by ascending id.

    Null and empty texts have no terms: such documents are not found and such
    items find nothing. Item rows that repeat an id are one item with the terms
    of all of them. Each document row is ranked for itself; those without an id
    come last among equals.
    """
    spark = docs.sparkSession
    kind = items.select(column_ref(item).alias("item")).schema["item"].dataType
    found = spark.createDataFrame([], "rank int, id long, score long").select(F.lit(None).cast(kind).alias("item"), "*")
    for names, vocabulary, terms in _item_blocks(items, item, item_text, item_bytes):
        counted = write_snapshot(spark, count_terms(docs, vocabulary, id_column, text), "term_counts")
        weights, documents, length = term_weights(counted, len(vocabulary))
        rare = max(1, documents // sample_rows)
        sample = counted.where(F.pmod(F.xxhash64("id"), F.lit(rare)) == 0)
        needed = [1] * len(names)
        first = _ranked(best_of_each_task(sample, terms, weights, documents, length, top, needed), top)
        for row in first.where(F.col("rank") == top).collect():
            needed[row.item] = row.score
        best = _ranked(best_of_each_task(counted, terms, weights, documents, length, top, needed), top)
        named = spark.createDataFrame([(k, name) for k, name in enumerate(names)],
                                      f"item long, name {kind.simpleString()}")
        found = found.unionByName(write_snapshot(spark, best.join(F.broadcast(named), "item").select(
            F.col("name").alias("item"), "rank", F.nullif("id", F.lit(_LAST_ID)).alias("id"), "score"), "ranking"))
    return found


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    found = search_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                             spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select(F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
