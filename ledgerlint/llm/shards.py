"""Sharding: deal documents to numbered shards by jump consistent hashing.

A document's key alone leads to its shard, with no table of shards to keep. The
key seeds a row of jumps 0 < a < b < ..., and the shard is the last jump below
the number of shards. One more shard therefore takes documents only into itself
and moves the smallest share that keeps all shards alike.

Everything is built-in expressions. Documents of a shard are numbered in chunks:
no task holds a shard, however large it is.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlint.llm.text import column_ref
from ledgerlint.session import materialize

SHARDS = 8

#: Parts in which the documents of each shard are numbered.
CHUNKS = 4096

#: The published generator of the jumps: state x 2862933555777941757 + 1, modulo 2^64.
MULTIPLIER = 2862933555777941757
MODULUS = 1 << 64

#: Jumps grow like powers of e, so no 64-bit key needs this many below 2^31.
MOST_JUMPS = 128


def _number(value: int) -> Column:
    return F.lit(Decimal(value))


def jump_shards(key: Column, shards: int) -> Column:
    """Struct (shard, grown_shard) of a 64-bit ``key``: its shard among
    ``shards``, and among one more.

    Products of two 64-bit numbers are taken as decimals, which hold them whole.
    """
    if not 1 <= shards < 1 << 31:
        raise ValueError("shards must be between 1 and 2^31 - 1")

    def jump(s: Column, _: Column) -> Column:
        state = F.pmod(s["state"] * _number(MULTIPLIER) + _number(1), _number(MODULUS)).cast("decimal(20,0)")
        top = F.floor(state / _number(1 << 33)).cast("double") + 1
        further = ((s["next"] + 1) * (F.lit(float(1 << 31)) / top)).cast("long")
        moved = F.struct(state.alias("state"), further.alias("next"),
                         F.when(s["next"] < shards, s["next"]).otherwise(s["shard"]).alias("shard"),
                         s["next"].alias("grown"))
        return F.when(s["next"] <= shards, moved).otherwise(s)

    start = F.struct(F.pmod(key.cast("decimal(20,0)"), _number(MODULUS)).cast("decimal(20,0)").alias("state"),
                     F.lit(0).cast("long").alias("next"), F.lit(0).cast("long").alias("shard"),
                     F.lit(0).cast("long").alias("grown"))
    steps = F.sequence(F.lit(1), F.lit(min(shards + 1, MOST_JUMPS)))
    return F.aggregate(steps, start, jump, lambda s: F.struct(
        s["shard"].cast("int").alias("shard"), s["grown"].cast("int").alias("grown_shard")))


def _dealt(docs: DataFrame, keep: list[str], shards: int, id_column: str, text: str) -> DataFrame:
    """Struct ``row``, the sizes and shards, and the place (chunk, id) that
    orders the documents of a shard."""
    id_ = column_ref(id_column).cast("long")
    body = F.coalesce(column_ref(text).cast("string"), F.lit("")).cast("binary")
    rows = docs.select(F.struct(F.lit(True).alias("_"), *[column_ref(c) for c in keep]).alias("row"),
                       id_.alias("id"), (F.octet_length(body) + 1).cast("long").alias("size"),
                       F.crc32(body).alias("text_crc32"))
    key = F.coalesce("id", F.lit(0))
    return rows.select("*", jump_shards(key, shards).alias("to"),
                       F.pmod(F.xxhash64("id", "text_crc32", "size"), F.lit(CHUNKS)).cast("int").alias("chunk")) \
               .select("row", "id", "size", "text_crc32", "to.*", "chunk")


def assign_shards(docs: DataFrame, keep: list[str], shards: int = SHARDS, id_column: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Shard and place in it for every document, beside struct ``row`` with the
    columns ``keep``.

    ``size`` (UTF-8 bytes of the text plus one) and ``text_crc32`` describe the
    text; ``shard`` counts from 0, as does ``slot``, which has no gaps within a
    shard; ``grown_shard`` is the shard if there were one more. A null text
    counts as empty. Documents without an id share the shard of id 0. Rows that
    repeat an id share its shard and have slots of their own. The id decides the
    shard alone; how large the texts are and which are equal has no influence.
    """
    numbered = _dealt(docs, keep, shards, id_column, text)
    own = Window.partitionBy("shard", "chunk").orderBy("id", "text_crc32", "size")
    numbered = materialize(numbered.withColumn("place", F.row_number().over(own)))
    before = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = numbered.groupBy("shard", "chunk").agg(F.count("*").alias("n"))
    chunks = chunks.select("shard", "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    return numbered.join(chunks, ["shard", "chunk"]).select(
        "row", "size", "text_crc32", "shard", (F.col("first") + F.col("place") - 1).alias("slot"), "grown_shard")


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, id_column: str = "doc_id",
                 text: str = "text") -> None:
    """Write the documents as Parquet, one folder ``shard=N`` for each shard.

    Rows are range-sorted by shard and by the order of the slots, so a file
    holds neighbours of one shard and a large shard has several files. A column
    called ``shard`` gives way to the shard number. ``path`` must not exist.
    """
    rows = _dealt(docs, [c for c in docs.columns if c.lower() != "shard"], shards, id_column, text)
    order = ["shard", "chunk", "id", "text_crc32", "size"]
    (rows.repartitionByRange(*order).sortWithinPartitions(*order)
     .select("shard", "row.*").drop("_").write.partitionBy("shard").mode("errorifexists").parquet(path))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard, slot and next shard of every document."""
    found = assign_shards(spark.read.parquet(f"{tables_dir}/documents.parquet"), ["doc_id"])
    return found.select(F.col("row.doc_id").alias("doc_id"), "size", "text_crc32", F.lit("key").alias("law"),
                        "shard", "slot", "grown_shard")
