"""Byte-level BPE: encode whole texts to token ids and decode ids to bytes.

The tiktoken library does the work from a local rank file. Its pattern matcher
slows down or gives up on very long texts, so long texts are first cut where
the split pattern always ends a match: between a character and the white space
after it. A stretch without such a place is matched piece by piece instead.
"""

from __future__ import annotations

import base64
import hashlib
import os

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlint.llm.text import kept, map_documents

#: How a text is split before the merges of byte pairs.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Texts are cut into parts of about so many characters.
PART_CHARS = 20_000

RANK_FILE = "byte_bpe_50k.tiktoken"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a local rank file (some MB at most)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Codec:
    """Encoder and decoder for one rank table."""

    def __init__(self, ranks: dict[bytes, int], part_chars: int = PART_CHARS):
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = regex.compile(SPLIT_PATTERN)
        self.gap = regex.compile(r"(?<=\S)\s")
        self.part_chars = part_chars

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        for part in self.parts(text):
            if len(part) <= 2 * self.part_chars:
                ids += self.encoding.encode_ordinary(part)
            else:
                for piece in self.pieces.finditer(part):
                    ids += self.encoding._encode_single_piece(piece[0])
        return ids

    def parts(self, text: str) -> list[str]:
        """``text`` cut before white space that follows another character."""
        found, begin = [], 0
        while len(text) - begin > self.part_chars:
            cut = self.gap.search(text, begin + self.part_chars)
            if cut is None:
                break
            found.append(text[begin:cut.start()])
            begin = cut.start()
        return [*found, text[begin:]]

    def decode(self, ids: list[int]) -> bytes:
        return self.encoding.decode_bytes(ids)


def _in_workers(spark: SparkSession, ranks: dict[bytes, int]):
    """A function that gives each Python worker one codec for ``ranks``."""
    shared, made = spark.sparkContext.broadcast(ranks), []

    def codec() -> Codec:
        if not made:
            made.append(Codec(shared.value))
        return made[0]

    return codec


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], keep: list[str], text: str = "text",
                 check: bool = False) -> DataFrame:
    """Struct ``row`` with the columns ``keep``, and ``ids``, the tokens of the
    whole text. A null or empty text has none.

    With ``check`` the ids of each text are decoded again at once, by the same
    worker and codec; a text whose bytes do not come back fails the job.
    """
    codec = _in_workers(docs.sparkSession, ranks)

    def tokens(text: str) -> np.ndarray:
        ids = codec().encode(text)
        if check and codec().decode(ids) != text.encode():
            raise ValueError("tokens do not decode to the text")
        return np.array(ids, np.int32)

    def compute(texts: pa.Array) -> dict:
        return {"ids": pa.array([tokens(t.as_py() or "") for t in texts], pa.list_(pa.int32()))}

    return map_documents(docs, text, keep, compute, T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def decode_tokens(tokens: DataFrame, ranks: dict[bytes, int], ids: str = "ids") -> DataFrame:
    """``tokens`` with column ``decoded``, the raw bytes that the ids stand for.

    They are the text's own UTF-8 bytes; any slice of ids decodes as well,
    also one that cuts a character in two. Null ids decode to no bytes.
    """
    codec = _in_workers(tokens.sparkSession, ranks)

    @F.pandas_udf(T.BinaryType())
    def decoded(rows):
        decode = codec().decode
        return rows.map(lambda r: decode(r.tolist()) if r is not None else b"")

    return tokens.withColumn("decoded", decoded(F.col(ids)))


@F.pandas_udf(T.StringType())
def ids_sha256(rows):
    """SHA-256 of ids as little-endian unsigned 32-bit integers, in hex."""
    return rows.map(lambda r: hashlib.sha256(np.asarray(r if r is not None else [], "<u4").tobytes()).hexdigest())


def byte_bpe(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded bytes for every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return token_digests(docs, tokenizer_dir)


def token_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode ``docs``; one row per document with column ``doc_id``."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    tokens = encode_texts(docs, ranks, ["doc_id"])
    return decode_tokens(tokens, ranks).select(
        *kept(tokens, ["doc_id"]), F.size("ids").cast("long").alias("n_tokens"),
        ids_sha256("ids").alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def tokenize_documents(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``n_tokens`` of each document.

    The ids are decoded again; a document whose bytes do not come back fails the job.
    """
    ranks = read_ranks(os.path.join(tokenizer_dir, RANK_FILE))
    tokens = encode_texts(docs, ranks, ["doc_id"], check=True)
    return tokens.select(*kept(tokens, ["doc_id"]), "ids", F.size("ids").cast("long").alias("n_tokens"))
