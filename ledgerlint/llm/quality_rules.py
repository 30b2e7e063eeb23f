"""Quality rules: an isolation forest over text statistics finds odd documents.

Every document gets the counts that plain quality rules use (words, symbols,
repeated lines, repeated passages, ...). A forest of random splits is grown on
the statistics of rows labelled good; a document that few splits set apart from
them has a short path and is odd. The path length below which a document is
rejected is taken from labelled rows: the one that rejects most bad rows while
at most ``max_good_rejected`` of the good ones go. Documents with too few words
or too much repetition are rejected in any case.

Every labelled row counts, however many there are. Half of the good rows are dealt
out to the trees, each grown in a task of its own; all other rows set the threshold.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlint.llm.text import (ASCII_LOWER, NOT_SPACE, Words, buffer_of, column_ref, hash_spans, kept,
                                 map_documents, mix, padded, totals)

WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

TREES = 100
#: Rows that a tree is grown on, at least: where there are fewer for each, trees share rows.
TREE_ROWS = 256
#: Steps in which path lengths are counted for the threshold.
LENGTH_STEP = 0.001
MAX_GOOD_REJECTED = 0.002

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_UPPER = np.zeros(256, dtype=bool)
_UPPER[65:91] = True
_LETTER = _UPPER[ASCII_LOWER] | _UPPER
_LETTER[97:123] = True
_MARK = np.zeros(256, dtype=bool)
_MARK[list(b"!?.,;:-_/\\\"'()[]{}=+~^@`")] = True
_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[48:58] = True

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_FEATURES = 8


def _repeated(group: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items share their hash with another of the same group, and which
    of them are not the first such item."""
    order = np.argsort(mix(hashes + group.astype(np.uint64)), kind="stable")
    same = (hashes[order][1:] == hashes[order][:-1]) & (group[order][1:] == group[order][:-1])
    some, later = np.zeros(len(order), bool), np.zeros(len(order), bool)
    some[order[1:][same]] = some[order[:-1][same]] = True
    later[order[1:][same]] = True
    return some, later


def rule_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """The rule counts of each text, and ``features``, the rates made of them."""
    raw, offsets = buffer_of(texts)
    data = padded(raw)
    words = Words(data, offsets, NOT_SPACE)
    n = words.counts

    hashes = hash_spans(data, words.starts, words.lengths)
    covered = np.zeros(len(hashes) + 1, np.int64)
    if len(hashes) >= WINDOW:
        start = np.flatnonzero(words.doc[WINDOW - 1:] == words.doc[:len(hashes) - WINDOW + 1])
        joint = mix(hashes[start])
        for k in range(1, WINDOW):
            joint = mix(joint + hashes[start + k])
        some, _ = _repeated(words.doc[start], joint)
        np.add.at(covered, start[some], 1)
        np.add.at(covered, start[some] + WINDOW, -1)
    repeated = np.cumsum(covered)[:-1] > 0

    # a line ends at "\n" or with its document
    breaks = np.flatnonzero(raw == 10)
    begin = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    line_doc = np.searchsorted(offsets, begin, side="right") - 1
    tail = np.isin(begin, offsets) & ~np.isin(begin, offsets[:-1])
    begin, line_doc = begin[~tail], line_doc[~tail]
    stop = np.minimum(np.append(begin[1:], len(raw)), offsets[np.minimum(line_doc + 1, len(offsets) - 1)])
    stop = stop - ((stop > begin) & (data[np.maximum(stop - 1, 0)] == 10))
    full = np.searchsorted(words.starts, stop) > np.searchsorted(words.starts, begin)
    begin, stop, line_doc = begin[full], stop[full], line_doc[full]
    _, later = _repeated(line_doc, hash_spans(data, begin, stop - begin))

    docs = len(n)
    chars = totals(words.inside & ((raw & 0xC0) != 0x80), offsets)
    out = {"n_words": n, "word_chars": chars, "n_symbols": totals(_SYMBOL[raw], offsets),
           "n_dup_lines": np.bincount(line_doc[later], minlength=docs),
           "n_repeat_words": totals(repeated, words.first)}
    letters = np.maximum(totals(_LETTER[raw], offsets), 1)
    lines = np.maximum(np.bincount(line_doc, minlength=docs), 1)
    size, some_words = np.maximum(chars, 1), np.maximum(n, 1)
    out["features"] = np.column_stack([
        chars / some_words, out["n_symbols"] / size, out["n_dup_lines"] / lines,
        out["n_repeat_words"] / some_words, totals(_UPPER[raw], offsets) / letters,
        totals(_MARK[raw], offsets) / size, totals(_DIGIT[raw], offsets) / size,
        some_words / lines / 100]).astype(np.float64)
    return out


def _path_bias(rows) -> np.ndarray:
    """Mean path length of an unsuccessful search among so many rows."""
    rows = np.asarray(rows, float)
    return np.where(rows > 1, 2 * (np.log(np.maximum(rows - 1, 1)) + 0.5772156649) - 2 * (rows - 1) / np.maximum(rows, 1), 0)


def grow_tree(rows: np.ndarray, spread: np.ndarray, weight: np.ndarray, seed: int) -> tuple:
    """A random tree as arrays (feature, split, left child, path length).

    A split may fall outside the values seen, by up to a quarter of the
    feature's ``spread``: a value that no grown row has then ends its path at
    once, even where all grown rows agree. Features are drawn by ``weight``.
    The right child follows the left one; a leaf has feature -1 and holds the
    path length of rows that end there. The depth is bounded, and with it the
    size of the tree, however many rows it is grown on.
    """
    random, chances = np.random.default_rng(seed), np.cumsum(weight)
    deepest = int(np.ceil(np.log2(TREE_ROWS))) + 4
    feature, split, child, length = [-1], [0.0], [0], [0.0]
    todo = [(0, rows, 0)]
    while todo:
        node, part, depth = todo.pop()
        if depth >= deepest or len(part) < 2:
            length[node] = depth + float(_path_bias(len(part)))
            continue
        f = int(np.searchsorted(chances, random.random() * chances[-1]))
        at = random.uniform(part[:, f].min() - spread[f] / 4, part[:, f].max() + spread[f] / 4)
        feature[node], split[node], child[node] = f, at, len(feature)
        feature += [-1, -1]
        split += [0.0, 0.0]
        child += [0, 0]
        length += [depth + 1.0, depth + 1.0]
        for k, own in enumerate((part[part[:, f] < at], part[part[:, f] >= at])):
            if len(own):
                todo.append((child[node] + k, own, depth + 1))
    return np.array(feature), np.array(split), np.array(child), np.array(length)


def grow_forest(rows: DataFrame, spread: np.ndarray, weight: np.ndarray, trees: int = TREES) -> list[tuple]:
    """Trees grown on all ``features`` of ``rows``, dealt out by the hash of ``id``."""
    count = rows.count()
    if not count:
        return []
    shares = min(trees, -(-trees * TREE_ROWS // count))
    first = F.pmod(F.xxhash64("id", F.lit("tree")), F.lit(trees))
    dealt = rows.select("features", F.explode(F.sequence(first, first + shares - 1)).alias("tree")) \
                .select("features", F.pmod("tree", F.lit(trees)).alias("tree"))

    def grow(key: tuple, part: pa.Table) -> pa.Table:
        values = np.array(part["features"].to_pylist(), float)
        # rows arrive in any order
        grown = grow_tree(values[np.lexsort(values.T)], spread, weight, key[0].as_py())
        return pa.table({"tree": [key[0].as_py()], **{c: [a] for c, a in zip(_TREE.fieldNames()[1:], grown)}})

    return [tuple(np.array(a) for a in r[1:]) for r in dealt.groupBy("tree").applyInArrow(grow, _TREE).orderBy("tree").collect()]


_TREE = T.StructType([T.StructField("tree", T.LongType()), T.StructField("feature", T.ArrayType(T.LongType())),
                      T.StructField("split", T.ArrayType(T.DoubleType())), T.StructField("child", T.ArrayType(T.LongType())),
                      T.StructField("length", T.ArrayType(T.DoubleType()))])


def separation(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Each feature's standard deviation, and how far its distribution differs
    between good and bad rows, cubed: the largest gap between the two cumulative
    shares, 0 to 1. All ones where either is empty.

    Texts without words say nothing about the gap. Values are counted in half
    precision, so that no task holds more than the few thousand of them.
    """
    values = rows.select("good", (F.col("features")[0] > 0).alias("fine"), F.posexplode("features").alias("f", "value"))
    spread, weight = np.ones(_FEATURES), np.ones(_FEATURES)
    for r in values.groupBy("f").agg(F.stddev_pop("value").alias("spread")).collect():
        spread[r.f] = r.spread
    scale = F.pow(F.lit(2.0), F.lit(10) - F.floor(F.log2("value")))
    rounded = F.when(F.col("value") > 0, F.floor(F.col("value") * scale) / scale).otherwise(F.lit(0.0))
    counts = values.where("fine").groupBy("f", rounded.alias("value")).agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    every = Window.partitionBy("f")
    share = lambda c: F.sum(c).over(every.orderBy("value")) / F.nullif(F.sum(c).over(every), F.lit(0))
    gaps = counts.select("f", F.abs(share("good") - share("bad")).alias("gap")).groupBy("f").agg(F.max("gap").alias("gap"))
    for r in gaps.where("gap IS NOT NULL").collect():
        weight[r.f] = r.gap ** 3 + 1e-6
    return spread, weight


def path_lengths(forest: list[tuple], rows: np.ndarray) -> np.ndarray:
    """Mean path length of each row; short paths mark odd rows."""
    total = np.zeros(len(rows))
    for feature, split, child, length in forest:
        node = np.zeros(len(rows), np.int64)
        live = np.arange(len(rows))
        while len(live):
            f = feature[node[live]]
            live, f = live[f >= 0], f[f >= 0]
            at = node[live]
            node[live] = child[at] + (rows[live, f] >= split[at])
        total += length[node]
    return total / max(1, len(forest))


def calibrate(steps: np.ndarray, good: np.ndarray, bad: np.ndarray,
              max_good_rejected: float = MAX_GOOD_REJECTED) -> float:
    """The path length below which rows are rejected.

    ``good`` and ``bad`` count the rows whose path length lies in each of the
    ascending ``steps``. At most the given share of the good rows lies below the
    result. Without bad rows there is nothing to reject.
    """
    if not good.sum() or not bad.sum():
        return 0.0
    below = steps[np.searchsorted(np.cumsum(good), int(max_good_rejected * good.sum()), side="right")]
    caught = steps[(steps < below) & (bad > 0)]
    # halfway between the last rejected bad row and the first kept good one
    return float((caught.max() + 1 + below) / 2 * LENGTH_STEP) if len(caught) else 0.0


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text", label: str = "quality",
        max_good_rejected: float = MAX_GOOD_REJECTED) -> tuple[list[tuple], float]:
    """Forest and threshold from all labelled rows.

    Half of the good rows grow the forest, all others set the threshold. Only the
    trees and counts of bounded number reach the driver.
    """
    marked = (labels.select(column_ref(id_column).alias("id"), column_ref(label).alias("label"))
              .dropna().groupBy("id").agg((F.min("label") == 1).alias("good")))
    # statistics are joined, not texts: those would have to be shuffled
    texts = docs.select(column_ref(id_column).alias("id"), column_ref(text).alias("text")).where("id IS NOT NULL")
    rows = (map_documents(texts, "text", ["id"], _features, T.StructType([_FEATURE_FIELD]))
            .select("row.id", "features").join(marked, "id")
            .groupBy("id").agg(F.first("good").alias("good"), F.min("features").alias("features"))
            .withColumn("grows", F.col("good") & (F.pmod(F.xxhash64("id"), F.lit(2)) == 0)).persist())
    try:
        forest = grow_forest(rows.where("grows"), *separation(rows))
        lengths = rows.where("NOT grows").select("good", _path_length(forest)("features").alias("length"))
        tally = (lengths.groupBy(F.floor(F.col("length") / LENGTH_STEP).alias("step"))
                 .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")).orderBy("step").collect())
    finally:
        rows.unpersist()
    return forest, calibrate(*np.array(tally, np.int64).reshape(-1, 3).T, max_good_rejected)


def _path_length(forest: list[tuple]):
    @F.pandas_udf(T.DoubleType())
    def length(features: pd.Series) -> pd.Series:
        return pd.Series(path_lengths(forest, np.stack(features.to_numpy())) if len(features) else [], dtype=float)
    return length


_FEATURE_FIELD = T.StructField("features", T.ArrayType(T.DoubleType()))


def _features(texts: pa.Array) -> dict[str, pa.Array]:
    return {"features": pa.array(list(rule_statistics(texts)["features"]), pa.list_(pa.float64()))}


_RESULT = T.StructType([*[T.StructField(c, T.LongType()) for c in _COUNTS],
                        T.StructField("base_failed", T.BooleanType()),
                        T.StructField("path_length", T.DoubleType()),
                        T.StructField("kept", T.BooleanType())])


def judge(docs: DataFrame, model: tuple[list[tuple], float], keep: list[str], text: str = "text") -> DataFrame:
    """Counts, path length and verdict of each document, beside struct ``row``.

    Nulls and empty texts have no words and are rejected. Repeated rows are
    judged alike, each on its own text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> dict:
        forest, shortest = shared.value
        found = rule_statistics(texts)
        n = found["n_words"]
        failed = (n < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEAT_PERCENT * n)
        length = path_lengths(forest, found.pop("features"))
        return found | {"base_failed": failed, "path_length": length, "kept": ~failed & (length >= shortest)}

    return map_documents(docs, text, keep, compute, _RESULT)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts and verdict of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = fit(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    judged = judge(docs, model, ["doc_id"])
    return judged.select(*kept(judged, ["doc_id"]), *_RESULT.fieldNames())


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with the columns they came with."""
    columns = [c for c in docs.columns]
    judged = judge(docs, fit(docs, labels), columns)
    return judged.where("kept").select(*kept(judged, columns))
