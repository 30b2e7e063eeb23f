"""Whole texts as flat UTF-8 buffers, for operators that work on words in numpy.

A block is a run of documents whose texts lie behind each other in one byte
array. Word boundaries, counts and hashes are then computed for the whole
block at once. Blocks are bounded by bytes, so memory does not depend on how
many rows an Arrow batch holds; a single longer text forms a block of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK_BYTES = 2 << 20
PAD = 8

#: Byte table that lower-cases A-Z and nothing else.
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32

#: Bytes of lower-case words: digits, a-z and everything beyond ASCII.
LETTER_OR_DIGIT = np.zeros(256, dtype=bool)
LETTER_OR_DIGIT[0x30:0x3A] = LETTER_OR_DIGIT[0x61:0x7B] = LETTER_OR_DIGIT[0x80:] = True

#: Bytes of words that end at ASCII white space.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False


def column_ref(name: str):
    """The top-level column called ``name``, dots and backticks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def blocks(batch: pa.RecordBatch, column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose texts together take at most ``limit`` bytes."""
    ends = np.cumsum(text_lengths(batch.column(column)))
    first = 0
    while first < batch.num_rows:
        before = ends[first - 1] if first else 0
        stop = max(first + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(first, stop - first)
        first = stop


def text_lengths(texts: pa.Array) -> np.ndarray:
    return np.diff(buffer_of(texts)[1])


def buffer_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of ``texts`` and the offsets of each; a null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, places, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(places, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def padded(data: np.ndarray, table: np.ndarray | None = None) -> np.ndarray:
    """A copy of ``data``, mapped by ``table``, with room to read 8 bytes anywhere."""
    out = np.zeros(len(data) + PAD, np.uint8)
    out[:len(data)] = data if table is None else table[data]
    return out


class Words:
    """The words of a block: byte ``starts`` and ``lengths``, the document
    ``doc`` of each, and ``first``, the index of each document's first word
    (one more entry than documents)."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray):
        size = int(offsets[-1])
        inside = is_word[data[:size]]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = offsets[1:-1]
        edges = edges[(edges > 0) & (edges < size)]
        begins[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        self.inside = inside
        self.starts = np.flatnonzero(begins)
        self.lengths = np.flatnonzero(ends) + 1 - self.starts
        self.first = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.first)
        self.doc = np.repeat(np.arange(len(self.counts)), self.counts)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; ``data`` is padded."""
    eight = np.ndarray((len(data) - PAD + 1,), "<u8", data, 0, (1,))
    out = mix(lengths.astype(np.uint64) + np.uint64(1))
    live, at, left = np.arange(len(starts)), starts.copy(), lengths.copy()
    while len(live):
        some = left > 0
        if not some.all():
            live, at, left = live[some], at[some], left[some]
            if not len(live):
                break
        unused = np.uint64(8) * (8 - np.minimum(left, 8)).astype(np.uint64)
        out[live] = mix(out[live] ^ ((eight[at] << unused) >> unused))
        at, left = at + 8, left - 8
    return out


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (multiply and shift, twice)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(32))


def totals(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive ``bounds``."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds])


def map_documents(docs: DataFrame, text: str, keep: Sequence[str],
                  compute: Callable[[pa.Array], dict[str, pa.Array]],
                  fields: T.StructType) -> DataFrame:
    """Run ``compute`` on blocks of the texts, with no shuffle.

    Returns struct column ``row`` with the columns ``keep`` as they came, and
    the computed ``fields``. Kept columns cannot clash with computed ones. A text
    that is kept travels once, as part of the row.
    """
    row = F.struct(F.lit(True).alias("_"), *[column_ref(c) for c in keep]).alias("row")
    in_row = text in keep
    rows = docs.select(row) if in_row else docs.select(row, column_ref(text).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if in_row:
                batch = batch.append_column("text", batch.column("row").field(text).cast(pa.string()))
            for block in blocks(batch, "text"):
                found = compute(block.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [block.column("row"), *[pa.array(found[f]) for f in names]], ["row", *names])

    names = fields.fieldNames()
    return rows.mapInArrow(run, T.StructType([rows.schema["row"], *fields.fields]))


def kept(df: DataFrame, keep: Sequence[str]) -> list:
    """The kept columns of a ``map_documents`` result as top-level columns."""
    return [F.col("row").getField(c).alias(c) for c in keep]
