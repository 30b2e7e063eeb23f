"""SimHash near-duplicates: documents whose fingerprints differ in few bits.

A fingerprint has 64 bits, each the majority vote of the hashes of the text's
word shingles. Two fingerprints within ``max_bits`` of each other have a value
halfway between them, within half that distance of both. So every distinct
fingerprint emits all values within half the distance, and fingerprints that
meet at a value are linked. Links are few per value: each fingerprint is tied
to the smallest one there, which keeps every group connected without listing
its pairs. Groups are then found by repeated grouping of those links.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlint.llm.text import ASCII_LOWER, column_ref, kept, map_documents
from ledgerlint.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42

_LOWER = ASCII_LOWER.tobytes()
_CHUNK = 1 << 15


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a whole text, A-Z in lower case, as a signed 64-bit number.

    Words end at ASCII white space. A text with fewer words than a shingle is
    one shingle; a text without words has fingerprint zero. A bit is set if
    more than half of the shingles' XXH64 hashes have it, repeats included.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    begins = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(shingle_words, len(words)) - 1:].tolist()
    digest, seed = xxhash.xxh64_intdigest, HASH_SEED
    votes = np.zeros(64, np.int64)
    for first in range(0, len(ends), _CHUNK):
        part = np.array([digest(joined[a:b], seed) for a, b in
                         zip(begins[first:first + _CHUNK], ends[first:first + _CHUNK])], "<u8")
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    packed = np.packbits(2 * votes > len(ends), bitorder="little")
    return int(packed.view("<i8")[0])


def fingerprints(docs: DataFrame, keep: list[str], text: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Struct ``row`` with the columns ``keep``, and ``fingerprint``."""
    def compute(texts: pa.Array) -> dict:
        return {"fingerprint": pa.array([fingerprint(t, shingle_words) for t in texts.to_pylist()], pa.int64())}

    return map_documents(docs, text, keep, compute, T.StructType([T.StructField("fingerprint", T.LongType())]))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def link_fingerprints(nodes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between the ids of fingerprints at most ``max_bits`` apart.

    ``nodes`` has one row per distinct ``fingerprint``, with its ``id``;
    ``max_bits`` is even, so that two fingerprints at that distance share a
    value halfway. The values are shuffled once: the smallest id at each and
    the fingerprints that meet it there are read from the same exchange.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    masks = [0, *(_signed(sum(1 << b for b in bits)) for r in range(1, max_bits // 2 + 1)
                  for bits in combinations(range(64), r))]
    ball = F.array(*[F.lit(m).cast("long") for m in masks])
    met = nodes.select("id", "fingerprint", F.explode(ball).alias("mask")).select(
        F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("value"), "id", "fingerprint").repartition("value")
    least = met.groupBy("value").agg(F.min(F.struct("id", "fingerprint")).alias("least"), F.count("*").alias("n"))
    apart = F.bit_count(F.col("least.fingerprint").bitwiseXOR(F.col("fingerprint")))
    return (met.join(least.where("n > 1"), "value").where((F.col("id") > F.col("least.id")) & (apart <= max_bits))
            .select(F.col("least.id").alias("a"), F.col("id").alias("b")).distinct())


def connect(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches, as (id, component).

    Each pass ties the larger neighbours of an id to the smallest one around it
    and then the smaller ones likewise, until nothing changes. Minima are
    aggregated before the shuffle and joined back, so an id with very many
    links is never gathered in one task.
    """
    links = materialize(links)
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("m").alias("a"), "b").where("a < b").distinct()
        smaller = larger.groupBy("b").agg(F.min("a").alias("m"))
        tied = larger.join(smaller, "b")
        after = materialize(tied.select(F.col("m").alias("a"), "b")
                            .union(tied.where("a > m").select(F.col("m").alias("a"), F.col("a").alias("b"))).distinct())
        if _summary(after) == _summary(links):
            return after.select(F.col("b").alias("id"), F.col("a").alias("component"))
        links = after


def _summary(links: DataFrame) -> tuple:
    """Number and checksum of the links, to see whether a pass changed any."""
    checksum = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(links.agg(F.count("*"), checksum).head())


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Every document's id, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest id that links of at most ``max_bits`` bits reach.

    Null and empty texts share fingerprint zero. Repeated rows keep their rows.
    Documents without an id keep a row too; they take part under the smallest
    id of their group, and their component is null if no member has an id.
    """
    prints = fingerprints(docs, [id_column], text, shingle_words)
    prints = materialize(prints.select(*kept(prints, [id_column]), "fingerprint"))
    nodes = prints.groupBy("fingerprint").agg(F.min(id_column).alias("id"))
    linked = connect(link_fingerprints(nodes.where("id is not null"), max_bits))
    found = nodes.join(linked, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(found, "fingerprint").select(
        id_column, F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The document with the smallest ``doc_id`` of each group, with its columns.

    Documents are told apart by id and text: of two texts under one id only the
    one that has a near-duplicate goes, and documents without an id come last in
    their group. Rows that repeat both stay one row each.
    """
    id_, text = column_ref("doc_id"), column_ref("text").cast("string")
    key = F.struct(id_.isNull().alias("nameless"), F.coalesce(id_, F.lit(0)).alias("id"), F.xxhash64(text).alias("text"))
    groups = near_duplicate_groups(docs.select(key.alias("key"), text.alias("text")), "key")
    dropped = groups.where("key <> component_id").select("key").distinct()
    return docs.join(dropped, key == dropped["key"], "left_anti").select(*[column_ref(c) for c in docs.columns])
