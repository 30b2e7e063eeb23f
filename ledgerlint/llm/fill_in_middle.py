"""Fill-in-the-middle: turn texts into prefix, suffix and middle for training.

A text is cut at two of its units (a run of letters, or any other character).
The cuts are drawn as ranks of units, while a text is sliced by characters. An
indexable skip list leads from one to the other: every link of its lanes knows
how many units and how many characters it skips, so going down from the sparsest
lane, adding up what is skipped, ends exactly at the unit asked for. Units are
scanned piece by piece and only a few of them become nodes, so the list of a very
long text is a small part of the text itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlint.llm.text import blocks, column_ref, kept, mix

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]")
PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")

#: Of 100 texts, so many stay plain; of 100 others, so many start with the suffix.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20

#: One in so many units is a node of the lowest lane, and one in so many nodes
#: of a lane is in the lane above.
BOTTOM, RISE = 32, 8

#: Bytes of text whose units are found at a time.
PIECE_BYTES = 1 << 18

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True


class UnitSkipList:
    """Where each unit of a text starts, as a skip list over its units.

    ``lanes`` run from the lowest to the sparsest; each is (units, characters,
    below): the widths of its links, and the place of each node in the lane
    below. ``units`` counts all units of the text.
    """

    def __init__(self, text: str):
        self.text = text
        ranks, places, heights = self._nodes(text.encode())
        self.lanes, lower, own = [], np.arange(len(ranks)), np.arange(len(ranks))
        while len(own) and (not self.lanes or len(own) > RISE):
            self.lanes.append((np.diff(np.append(ranks[own], self.units)).tolist(),
                               np.diff(np.append(places[own], len(text))).tolist(), np.searchsorted(lower, own)))
            lower, own = own, own[(heights[own] >= len(self.lanes)) | (own == 0)]

    def _nodes(self, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rank, character and height of the units that become nodes. Which ones
        do is drawn from a scramble of their ranks; the first is always one."""
        found, self.units, characters, letter_before = [], 0, 0, False
        for first in range(0, len(data), PIECE_BYTES):
            piece = np.frombuffer(data, np.uint8, min(PIECE_BYTES, len(data) - first), first)
            letter, character = _LETTER[piece], piece & 0xC0 != 0x80
            begins = character.copy()
            begins[1:] &= ~(letter[1:] & letter[:-1])
            begins[0] &= not (letter[0] and letter_before)
            starts = np.flatnonzero(begins)
            ranks = np.arange(self.units, self.units + len(starts), dtype=np.uint64)
            draws = mix(ranks + np.uint64(1))
            node = (draws % np.uint64(BOTTOM) == 0) | (ranks == 0)
            places = np.cumsum(character)[starts[node]] - 1 + characters
            found.append((ranks[node].astype(np.int64), places, draws[node] // np.uint64(BOTTOM)))
            self.units += len(starts)
            characters += int(np.count_nonzero(character))
            letter_before = bool(letter[-1])
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        ranks, places, draws = map(np.concatenate, zip(*found))
        heights, step = np.zeros(len(draws), np.int64), RISE
        while (rise := draws % np.uint64(step) == 0).any() and step < 1 << 40:
            heights += rise
            step *= RISE
        return ranks, places, heights

    def character_of(self, rank: int) -> int:
        """The character at which unit number ``rank`` starts, or the length of
        the text if there are just so many units."""
        if not 0 <= rank <= self.units:
            raise IndexError(rank)
        if rank == self.units:
            return len(self.text)
        character, node = 0, 0
        for units, characters, below in reversed(self.lanes):
            while rank >= units[node]:
                rank, character, node = rank - units[node], character + characters[node], node + 1
            node = int(below[node])
        for _ in range(rank):
            character = UNIT.match(self.text, character).end()
        return character


def rearrange(text: str, draws: list[int]) -> tuple[int, str, int | None, int | None, str]:
    """(units, form, characters of the prefix, of the middle, new text).

    The first two ``draws`` are the cuts, the third and fourth choose the form:
    ``psm`` is prefix, suffix, middle, each behind its mark; ``spm`` starts with
    the suffix; ``plain`` is the text as it was. Empty texts and texts that hold
    a mark already stay plain.
    """
    units = UnitSkipList(text)
    if not text or any(m in text for m in MARKS) or draws[2] % 100 >= 100 - PLAIN_PERCENT:
        return units.units, "plain", None, None, text
    low, high = sorted(d % (units.units + 1) for d in draws[:2])
    a, b = units.character_of(low), units.character_of(high)
    prefix, middle, suffix = PREFIX + text[:a], MIDDLE + text[a:b], SUFFIX + text[b:]
    if draws[3] % 100 < SUFFIX_FIRST_PERCENT:
        return units.units, "spm", a, b - a, suffix + prefix + middle
    return units.units, "psm", a, b - a, prefix + suffix + middle


def restored(output: Column, form: Column) -> Column:
    """The text from which ``output`` was made. The first occurrence of a mark is
    the mark itself, as no text that holds one is rearranged."""
    width = len(PREFIX)
    middle = F.instr(output, MIDDLE)
    second = F.when(form == "psm", F.instr(output, SUFFIX)).otherwise(F.instr(output, PREFIX))
    front = F.substring(output, F.lit(width + 1), second - width - 1)
    back = F.substring(output, second + width, middle - second - width)
    end = F.substring(output, middle + width, F.length(output))
    return (F.when(form == "psm", F.concat(front, end, back)).when(form == "spm", F.concat(back, end, front))
            .otherwise(output))


_RESULT = T.StructType([
    T.StructField("n", T.LongType()), T.StructField("form", T.StringType()), T.StructField("prefix_chars", T.LongType()),
    T.StructField("middle_chars", T.LongType()), T.StructField("output", T.StringType())])


def fill_in_middle(docs: DataFrame, keep: list[str], id_column: str = "doc_id", text: str = "text",
                   round_: int = 1) -> DataFrame:
    """Each text rearranged for fill-in-the-middle training, beside struct
    ``row`` with the columns ``keep``; no shuffle.

    ``output`` is the new text and ``form`` says how it is built (see
    ``rearrange``); ``n`` counts the units, ``prefix_chars`` and ``middle_chars``
    the characters of two parts, null if plain. Cuts and form depend only on the
    id and on ``round_``, which gives other cuts in another pass over the data.
    Null texts count as empty. Rows that repeat an id are cut by the same draws,
    as are all rows without an id.
    """
    seed = F.concat(F.lit(f"{round_}:"), F.coalesce(column_ref(id_column).cast("string"), F.lit("")))
    digest = F.sha2(seed, 256)
    draws = F.array(*[F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)])
    rows = docs.select(F.struct(F.lit(True).alias("_"), *[column_ref(c) for c in keep]).alias("row"),
                       draws.alias("draws"), F.coalesce(column_ref(text).cast("string"), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                made = [rearrange(t.as_py(), d.as_py()) for t, d in zip(block.column("text"), block.column("draws"))]
                yield pa.RecordBatch.from_arrays(
                    [block.column("row"), *[pa.array(values, kind) for values, kind in
                                            zip(zip(*made), (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()))]],
                    ["row", *_RESULT.names])

    return rows.mapInArrow(run, T.StructType([rows.schema["row"], *_RESULT.fields]))


def infilling_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rearranged once, and whether its text can be rebuilt."""
    found = fill_in_middle(spark.read.parquet(f"{tables_dir}/documents.parquet"), ["doc_id"])
    return found.select(*kept(found, ["doc_id"]), "n", "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
