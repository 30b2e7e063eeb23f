"""Benchmark decontamination: find test passages in the corpus by suffix arrays.

Every block of documents is a shard with a suffix array of its own: the places
of its words, sorted by the words that follow. All suffixes of the test items
are looked up in it by binary search, which gives every verbatim occurrence of
their first ``window`` words and, joined up, the longest matches. Places that
too few words of the test set follow cannot match and are left out of the array.
No data is shuffled.

The test set is sent to the executors in parts of bounded size, one for each pass
over the documents; a large one means more passes, not more memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlint.llm.text import (ASCII_LOWER, LETTER_OR_DIGIT, Words, blocks, buffer_of, column_ref, hash_spans, kept,
                                 map_documents, padded)
from ledgerlint.sources.store import write_snapshot

#: Words in a row that have to agree; a shorter test item has to occur whole.
WINDOW = 13

#: A document is contaminated if at least one in so many words is hit.
MIN_SHARE = 20

#: Text bytes of the test set that are searched in one pass.
PART_BYTES = 8 << 20

#: Of equal windows within one item, so many are followed to find longer matches.
MOST_EQUAL = 8


def _words_of(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """The words of each text, A-Z in lower case, and their hashes."""
    raw, offsets = buffer_of(texts)
    data = padded(raw, ASCII_LOWER)
    words = Words(data, offsets, LETTER_OR_DIGIT)
    return words, hash_spans(data, words.starts, words.lengths)


def _suffixes(numbers: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` word numbers from each place on, as byte strings that sort
    as the numbers do. A last byte keeps trailing zero bytes from being lost."""
    table = np.full((len(places), 4 * length + 1), 1, np.uint8)
    for k in range(length):
        table[:, 4 * k:4 * k + 4] = numbers[places + k].astype(">u4").view(np.uint8).reshape(-1, 4)
    return table.view(f"S{4 * length + 1}").ravel()


class TestSet:
    """The windows of the test items, ready to be looked up."""

    __test__ = False

    def __init__(self, items: list[str], texts: pa.Array, window: int = WINDOW):
        words, hashes = _words_of(texts)
        self.items = items
        self.vocabulary = np.unique(hashes)
        numbers = np.searchsorted(self.vocabulary, hashes) + 1
        size = np.minimum(words.counts, window)
        #: (words per window, the windows, the item of each, its place in the item)
        self.windows = []
        for length in np.unique(size[size > 0]).tolist():
            own = np.flatnonzero(size == length)
            owner = np.repeat(own, words.counts[own] - length + 1)
            first = np.concatenate([np.arange(words.first[i], words.first[i + 1] - length + 1) for i in own])
            windows = _suffixes(numbers, first, length)
            order = np.lexsort([np.arange(len(owner)), np.unique(windows, return_inverse=True)[1], owner])
            new = np.append(True, (windows[order][1:] != windows[order][:-1]) | (owner[order][1:] != owner[order][:-1]))
            nth = np.arange(len(order)) - np.flatnonzero(new)[np.cumsum(new) - 1]
            some = np.sort(order[nth < MOST_EQUAL])
            self.windows.append((length, windows[some], owner[some], (first - words.first[owner])[some]))

    def search(self, texts: pa.Array) -> tuple[Words, list[list[tuple]]]:
        """The texts' words, and the matches in each text: (item, first word,
        number of words, first word in the item)."""
        words, hashes = _words_of(texts)
        matches: list[list[tuple]] = [[] for _ in range(len(texts))]
        if len(hashes) and self.windows:
            at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
            known = self.vocabulary[at] == hashes
            # how many words of the test set follow from each place on, within its text
            stops = np.flatnonzero(np.append(~known, True))
            follow = stops[np.searchsorted(stops, np.arange(len(hashes)))]
            follow = np.minimum(follow, words.first[1:][words.doc]) - np.arange(len(hashes))
            for length, windows, owner, within in self.windows:
                places = np.flatnonzero(follow >= length)
                suffixes = _suffixes(at + 1, places, length)
                order = np.argsort(suffixes, kind="stable")
                suffixes, places = suffixes[order], places[order]
                low = np.searchsorted(suffixes, windows, "left")
                times = np.searchsorted(suffixes, windows, "right") - low
                if times.any():
                    found = np.repeat(np.arange(len(windows)), times)
                    inner = np.arange(len(found)) - np.repeat(np.cumsum(times) - times, times)
                    place = places[low[found] + inner]
                    for doc, *match in _joined(words.doc[place], owner[found], place, within[found], length):
                        matches[doc].append((self.items[match[0]], match[1] - int(words.first[doc]), *match[2:]))
        return words, matches


def _joined(doc: np.ndarray, item: np.ndarray, place: np.ndarray, within: np.ndarray, length: int) -> list[tuple]:
    """Windows that follow each other in both text and item, joined to the longest
    matches: (text, item, first word, number of words, first word in the item).
    Of an item's overlapping matches those that cover nothing of their own are left out."""
    order = np.lexsort([place, place - within, item, doc])
    doc, item, place, within = doc[order], item[order], place[order], within[order]
    new = np.append(True, (np.diff(place) != 1) | (np.diff(within) != 1) | (np.diff(item) != 0) | (np.diff(doc) != 0))
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, len(new))) + length - 1
    runs = sorted(zip(doc[first].tolist(), item[first].tolist(), place[first].tolist(), (-size).tolist(), within[first].tolist()))
    out: list[tuple] = []
    for text, name, begin, negative, inner in runs:
        own = [o for o in out[-2:] if o[:2] == (text, name)]
        if own and begin - negative <= own[-1][2] + own[-1][3]:
            continue
        if len(own) == 2 and begin <= own[0][2] + own[0][3]:
            out.pop()
        out.append((text, name, begin, -negative, inner))
    return out


def _parts(tests: DataFrame, item: str, text: str, part_bytes: int, window: int) -> tuple[int, Iterator[TestSet]]:
    """The number of parts of the test set, and each part of at most about
    ``part_bytes``; an item is never split.

    Items are dealt by hash, so that each part can be fetched by itself.
    """
    items = tests.select(column_ref(item).cast("string").alias("item"), column_ref(text).cast("string").alias("text"))
    items = items.where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).head()[0] or 0
    count = -(-2 * total // part_bytes) if total > part_bytes else 1

    def fetch() -> Iterator[TestSet]:
        for k in range(count):
            part = items.where(F.pmod(F.xxhash64("text"), F.lit(count)) == k).orderBy("item", "text").toArrow()
            yield TestSet(part["item"].to_pylist(), pa.chunked_array(part["text"]).combine_chunks(), window)
    return count, fetch()


_MATCH = T.StructType([T.StructField("item", T.StringType()), T.StructField("first_word", T.LongType()),
                       T.StructField("n_words", T.LongType()), T.StructField("item_word", T.LongType())])
_MATCHES = T.StructField("matches", T.ArrayType(_MATCH))
_FOUND = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()), _MATCHES,
    T.StructField("items", T.ArrayType(T.StringType())), T.StructField("contaminated", T.BooleanType())])
_ARROW_MATCHES = pa.list_(pa.struct([("item", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()),
                                     ("item_word", pa.int64())]))


def _covered(matches: list[tuple]) -> int:
    """Words that lie in some match."""
    total = end = 0
    for _, first, size, _ in sorted(matches, key=lambda m: m[1]):
        total += max(first + size - max(first, end), 0)
        end = max(end, first + size)
    return total


def _summary(words: Words, matches: list[list[tuple]]) -> dict:
    n, n_hit = words.counts, np.array([_covered(m) for m in matches], np.int64)
    return {"n_words": n, "n_hit": n_hit, "contaminated": (n_hit > 0) & (MIN_SHARE * n_hit >= n),
            "matches": _as_arrow(matches),
            "items": pa.array([sorted({m[0] for m in own if m[0] is not None}) for own in matches], pa.list_(pa.string()))}


def _as_arrow(matches: list[list[tuple]]) -> pa.Array:
    names = _MATCH.fieldNames()
    return pa.array([[dict(zip(names, m)) for m in sorted(own, key=lambda m: (m[1], m[0] or ""))] for own in matches], _ARROW_MATCHES)


def find_test_passages(docs: DataFrame, tests: DataFrame, keep: list[str], text: str = "text", item: str = "item_id",
                       test_text: str = "text", window: int = WINDOW, part_bytes: int = PART_BYTES) -> DataFrame:
    """Matches of the test items in each document, beside struct ``row``.

    ``matches`` are the longest verbatim matches: the item, the first word and
    the number of words in the document, and the first word in the item (words
    from 0). ``n_words`` and ``n_hit`` count all words and those in a match;
    ``items`` are the sorted ids of items that occur; then ``contaminated``. Null
    and empty texts have no words. A test row without text is ignored, one without
    id is searched but not listed; rows that repeat an id count as one item. An
    item that repeats a passage many times may have long matches given in parts.
    """
    spark = docs.sparkSession
    count, parts = _parts(tests, item, test_text, part_bytes, window)
    for left, part in zip(range(count - 1, -1, -1), parts):
        shared = spark.sparkContext.broadcast(part)
        if left == count - 1 == 0:
            return map_documents(docs, text, keep, lambda texts: _summary(*shared.value.search(texts)), _FOUND)
        docs = _one_pass(docs, shared, text, keep, first=left == count - 1, last=not left)
        if left:
            # kept on disk, so that this part can go before the next one comes
            docs = write_snapshot(spark, docs, "test_matches")
            shared.destroy()
    return docs


def _one_pass(docs: DataFrame, shared: Broadcast, text: str, keep: list[str], first: bool, last: bool) -> DataFrame:
    """Add the matches of one part of the test set to those of earlier passes;
    the ``last`` pass sums them up instead of passing the text on."""
    if first:
        docs = docs.select(F.struct(F.lit(True).alias("_"), *[column_ref(c) for c in keep]).alias("row"),
                           column_ref(text).cast("string").alias("text"), F.lit(None).cast(_MATCHES.dataType).alias("matches"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                words, matches = shared.value.search(block.column("text"))
                for own, earlier in zip(matches, block.column("matches").to_pylist()):
                    own += [tuple(m.values()) for m in earlier or []]
                found = _summary(words, matches) if last else {"text": block.column("text"), "matches": _as_arrow(matches)}
                yield pa.RecordBatch.from_arrays([block.column("row"), *[pa.array(found[f]) for f in names]], ["row", *names])

    fields = _FOUND.fields if last else [T.StructField("text", T.StringType()), _MATCHES]
    names = [f.name for f in fields]
    return docs.mapInArrow(run, T.StructType([docs.schema["row"], *fields]))


def decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages found in every document."""
    found = find_test_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                               spark.read.parquet(f"{tables_dir}/benchmark.parquet"), ["doc_id"])
    return found.select(*kept(found, ["doc_id"]), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated", "matches")


def drop_contaminated(docs: DataFrame, tests: DataFrame) -> DataFrame:
    """The documents without a sizeable test passage, with their columns."""
    found = find_test_passages(docs, tests, docs.columns)
    return found.where("not contaminated").select(*kept(found, docs.columns))
