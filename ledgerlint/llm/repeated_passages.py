"""Suffix-array dedup: cut out passages that an earlier document has already.

A byte is removed if some string of ``length`` bytes that covers it also starts
in a document with a smaller id. The strings are found by sorting suffixes, one
bucket at a time, in three steps:

1. Anchors. Each string of ``length`` bytes has an anchor, its run of ``ANCHOR``
   bytes with the smallest hash, so equal strings have equal anchors. Only hashes
   of anchors are shuffled. Anchors that one document alone has lead to no match.
2. Suffix buckets. Texts that equal an earlier one are cut as a whole and need no
   search. For every shared anchor of the others, the stretch of text whose strings
   have it is sent to the anchor's bucket; equal stretches of a task are merged
   beforehand. An anchor that very many texts share would fill its bucket with the
   different text around it, so its strings are sent one by one, each to the bucket
   of its own hash, and once per task. Each bucket sorts its suffixes by itself. They are compared by their
   first bytes; those that agree for longer are told apart by the ranks of a
   difference cover sample, which is sorted beforehand, so no comparison reads a
   long tie.
3. Cuts. Suffixes that agree for ``length`` bytes stand together in the sorted
   bucket; all but those of the smallest document mark bytes to remove.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlint.llm.text import blocks, buffer_of, column_ref, hash_spans, mix, padded

#: Bytes that have to agree.
LENGTH = 50

#: Bytes of an anchor.
ANCHOR = 20

#: Any distance between two places is a difference of two members of COVER,
#: modulo PERIOD, so two suffixes have sampled places at one common distance.
PERIOD, COVER = 7, (0, 1, 3)

#: A stretch is cut after so many strings, which only matters in monotonous text.
MAX_STRINGS = 256

#: Bytes of text per suffix bucket, on average. Sorting takes some 60 times as much memory.
BUCKET_BYTES = 1 << 20

#: Suffix buckets' worth of text per bucket of anchors, which take less room.
ANCHOR_SHARE = 32

#: Tasks that share out the buckets of anchors, which they take one by one.
MOST_TASKS = 1 << 14

#: Bytes of text stretches among which a task looks for equal ones before it sends them.
#: They are held several times over, also by the JVM that receives them.
MAX_HELD_BYTES = 8 << 20

#: Bytes of text whose anchors are looked for at a time, which takes some 45 times as much memory.
PIECE_BYTES = 1 << 18

#: A frequent anchor has stretches of more than this share of a bucket.
FREQUENT = 1 / 4

#: Stretches of an anchor that are expected in the sample if it is just frequent, and their usual size.
SAMPLED, STRETCH_BYTES = 32, 80

#: Strings of frequent anchors that a task takes apart at a time.
MAX_APART = 1 << 18

#: Buckets over which the texts with one shared anchor are spread.
SPREAD = 64

#: Cuts that a task gathers before it passes them on.
MAX_HELD = 1 << 20

_LAST_ID = (1 << 63) - 1


def anchor_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of string starts with the same anchor: (first start, number of
    starts, document, hash of the anchor). Strings never cross documents, so
    some documents are searched at a time."""
    edges = np.flatnonzero(np.diff(offsets[:-1] // PIECE_BYTES, prepend=-1, append=-1))
    found = [_anchor_runs(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], length)
             for a, b in zip(edges, edges[1:])] or [_anchor_runs(data, offsets, length)]
    first, count, doc, marks = zip(*found)
    return (np.concatenate([f + offsets[a] for f, a in zip(first, edges)] or first), np.concatenate(count),
            np.concatenate([d + a for d, a in zip(doc, edges)] or doc), np.concatenate(marks))


def _anchor_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    size = int(offsets[-1])
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    own = np.arange(size) + length <= offsets[1:][doc]
    if not own.any():
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    room = np.zeros(size + length + 8, np.uint8)
    room[:size] = data[:size]
    eight = np.ndarray((size + length,), "<u8", room, 0, (1,))
    least = mix(mix(mix(eight[:-ANCHOR]) ^ eight[8:8 - ANCHOR]) ^ eight[ANCHOR - 8:-8])
    width, covered = length - ANCHOR + 1, 1
    while 2 * covered <= width:
        least = np.minimum(least[:-covered], least[covered:])
        covered *= 2
    least = np.minimum(least[:size], least[width - covered:width - covered + size])
    new = own.copy()
    new[1:] &= (least[1:] != least[:-1]) | ~own[:-1]
    first = np.flatnonzero(new)
    place = np.arange(size) - first[np.maximum(np.cumsum(new) - 1, 0)]
    first = np.flatnonzero(own & (place % MAX_STRINGS == 0))
    ends = np.flatnonzero(own & ~np.append(own[1:], False)) + 1
    stop = np.minimum(np.append(first[1:], size), ends[np.searchsorted(ends, first, side="right")])
    return first, stop - first, doc[first], least[first]


def _code(marks: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of each anchor hash, and 32 further bits of it, in one number."""
    return ((marks % np.uint64(buckets)) << np.uint64(32) | marks >> np.uint64(32)).astype(np.int64)


def _strings_of(count: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The strings of stretches that lie behind each other: (stretch, place in
    the stretch, place among all bytes)."""
    begin = np.cumsum(count + length - 1) - (count + length - 1)
    entry = np.repeat(np.arange(len(count)), count)
    inner = np.arange(len(entry)) - np.repeat(np.cumsum(count) - count, count)
    return entry, inner, begin[entry] + inner


def _is_later(alike: np.ndarray, id_: np.ndarray) -> np.ndarray:
    """Whether an equal value of ``alike`` has a smaller id."""
    order = np.lexsort([id_, alike])
    new = np.append(True, alike[order][1:] != alike[order][:-1])[:len(order)]
    later = np.zeros(len(order), bool)
    later[order] = id_[order] > id_[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    return later


def _runs_of(cut: np.ndarray, inner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unbroken runs of cut strings within a stretch: (first string, number)."""
    runs = np.flatnonzero(cut & ~(np.append(False, cut[:-1]) & (inner > 0)))
    return runs, np.add.reduceat(cut, runs, dtype=np.int64) if len(runs) else runs


def _send(buckets: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per bucket, each column's values as bytes."""
    order = np.argsort(buckets, kind="stable")
    names, first = np.unique(buckets[order], return_index=True)
    parts = np.split(order, first[1:]) if len(order) else []
    return pa.RecordBatch.from_arrays(
        [pa.array(names, pa.int64()), *[pa.array([v[p].tobytes() for p in parts], pa.binary()) for v in columns.values()]],
        ["bucket", *columns])


def _receive(batches: Iterator[pa.RecordBatch], kinds: dict[str, str]) -> Iterator[tuple]:
    """Each bucket with its columns, a list of arrays each; rows arrive sorted
    by bucket."""
    current, held = None, []
    joined = lambda: (current, *[[np.frombuffer(v, k) for v in h] for h, k in zip(zip(*held), kinds.values())])
    for batch in batches:
        for bucket, *row in zip(*[batch.column(c).to_pylist() for c in ("bucket", *kinds)]):
            if held and bucket != current:
                yield joined()
                held = []
            current = bucket
            held.append(row)
    if held:
        yield joined()


def frequent_anchors(texts: DataFrame, length: int, bucket_bytes: int) -> np.ndarray:
    """Hashes of the anchors that would fill a good part of a bucket alone.

    They are found in a sample of the texts. The sample decides only how strings
    are dealt to buckets; what is cut does not depend on it.
    """
    most = int(bucket_bytes * FREQUENT)
    one_in = max(1, most // (SAMPLED * STRETCH_BYTES))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                _, count, _, marks = anchor_runs(*buffer_of(block.column("text")), length)
                names, place = np.unique(marks, return_inverse=True)
                size = np.bincount(place, count + length - 1, len(names)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(size)], ["mark", "size"])

    sample = texts.where(F.pmod("key", F.lit(one_in)) == 0).select("text")
    found = (sample.mapInArrow(weigh, "mark long, size long").groupBy("mark").agg(F.sum("size").alias("size"))
             .where(F.col("size") * one_in > most).select("mark").collect())
    return np.array([r.mark for r in found], np.int64).view(np.uint64)


def shared_anchors(texts: DataFrame, length: int, buckets: int) -> DataFrame:
    """(content, anchors): the anchors of a text that a different text has too.

    A block of texts sends each anchor once, however many of its texts have it,
    so an anchor that very many texts share stays a small group.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                _, _, doc, marks = anchor_runs(*buffer_of(block.column("text")), length)
                order = np.argsort(marks, kind="stable")
                doc, marks = doc[order], marks[order]
                key = block.column("content").to_numpy()
                again = (marks[1:] == marks[:-1]) & (key[doc[1:]] != key[doc[:-1]])
                first = np.append(True, marks[1:] != marks[:-1])[:len(marks)]
                group = np.cumsum(first) - 1
                shared = np.bincount(group[1:][again], minlength=len(marks) + 1)[group] > 0
                code = _code(marks, buckets)
                for some, sign in ((first, False), (shared, True)):
                    # anchors shared within the block are known to be so already: negative buckets,
                    # of which each anchor has several, as nothing has to meet there
                    bucket = code[some] >> 32
                    sent = _send(~(bucket + buckets * (key[0] % SPREAD)) if sign else bucket, {"short": code[some].astype("<u4"), "text": doc[some].astype("<u4")})
                    texts_of = [np.unique(np.frombuffer(t, "<u4"), return_inverse=True) for t in sent.column("text").to_pylist()]
                    yield pa.RecordBatch.from_arrays(
                        [sent.column("bucket"), sent.column("short"),
                         pa.array([i.astype("<u2").tobytes() for _, i in texts_of], pa.binary()),
                         pa.array([key[t].tobytes() for t, _ in texts_of], pa.binary())], ["bucket", "short", "text", "keys"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, short, text, keys in _receive(batches, {"short": "<u4", "text": "<u2", "keys": "<i8"}):
            key = np.concatenate([k[t] for k, t in zip(keys, text)])
            code = np.concatenate(short).astype(np.int64) | max(bucket, ~bucket) % buckets << 32
            if bucket >= 0:
                order = np.lexsort([key, code])
                code, key = code[order], key[order]
                group = np.cumsum(np.append(True, code[1:] != code[:-1])) - 1
                differ = (code[1:] == code[:-1]) & (key[1:] != key[:-1])
                some = np.bincount(group[1:][differ], minlength=len(code))[group] > 0
                code, key = code[some], key[some]
            sent = _send(key, {"anchors": code})
            yield pa.RecordBatch.from_arrays(sent.columns, ["content", "anchors"])

    sent = texts.select("content", "text").mapInArrow(send, "bucket long, short binary, text binary, keys binary")
    return (sent.repartition(min(buckets, MOST_TASKS), "bucket").sortWithinPartitions("bucket")
            .mapInArrow(compare, "content long, anchors binary"))


def _prefix(room: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as numbers that sort like them."""
    return np.ndarray((len(room) - 7,), ">u8", room, 0, (1,))[places].astype(np.uint64)


def sort_suffixes(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of the suffixes at ``starts`` by their first ``length`` bytes,
    and for each in that order whether it differs from the one before.

    ``data`` has 8 more bytes than the last suffix needs. First the sampled
    places get ranks by the bytes that follow them. Suffixes are then sorted by
    eight bytes. Ties are split round by round: each suffix is compared with a
    pivot of its group by their ranks at the distance where both are sampled,
    and by the last eight bytes.
    """
    span = length - PERIOD + 1
    cover = np.zeros(PERIOD, bool)
    cover[list(COVER)] = True
    needed = np.zeros(len(data), bool)
    for shift in range(PERIOD):
        needed[starts + shift] = True
    sample = np.flatnonzero(needed & cover[np.arange(len(data)) % PERIOD])
    sample = sample[sample + span <= len(data)]
    window = np.ndarray((len(data) - span + 1,), f"V{span}", data, 0, (1,))[sample]
    table = np.ones((len(sample), span + 1), np.uint8)
    table[:, :span] = window.view(np.uint8).reshape(-1, span)
    del window
    strings = table.view(f"S{span + 1}").ravel()
    order = np.argsort(strings, kind="stable")
    strings = strings[order]
    ranks = np.zeros(len(data), np.int32)
    ranks[sample[order]] = np.cumsum(np.append(True, strings[1:] != strings[:-1])[:len(order)])
    del strings, table
    # common[a, b]: the distance from places a and b, modulo PERIOD, at which both are sampled
    common = np.array([[next(d for d in range(PERIOD) if cover[(a + d) % PERIOD] and cover[(b + d) % PERIOD])
                        for b in range(PERIOD)] for a in range(PERIOD)])

    head, tail = _prefix(data, starts), _prefix(data, starts + length - 8)
    order = np.argsort(head, kind="stable")
    new = np.append(True, head[order][1:] != head[order][:-1])[:len(order)]
    settled = np.zeros(len(order), bool)
    while True:
        begin = np.flatnonzero(new)
        size = np.diff(np.append(begin, len(order)))
        settled[begin[size == 1]] = True
        live = np.flatnonzero(~settled)
        if not len(live):
            return order, new
        group = np.cumsum(new)[live] - 1
        own, pivot = order[live], order[begin[group] + size[group] // 2]
        at = common[starts[own] % PERIOD, starts[pivot] % PERIOD]
        a, b = ranks[starts[own] + at], ranks[starts[pivot] + at]
        side = np.where(a != b, np.sign(a - b), (tail[own] > tail[pivot]).astype(np.int8) - (tail[own] < tail[pivot]))
        step = np.argsort(group * 3 + side + 1, kind="stable")
        order[live] = own[step]
        split = np.append(True, np.diff((group * 3 + side + 1)[step]) != 0)
        new[live] |= split
        # what equals its pivot needs no further round
        settled[live[side[step] == 0]] = True


def whole_copies(texts: DataFrame) -> DataFrame:
    """(key, id) of texts that equal the whole text of a smaller id."""
    marked = texts.select("key", "id", F.md5(F.col("text").cast("binary")).alias("digest"))
    least = marked.groupBy("digest").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    return marked.join(least, "digest").where("id > least").select("key", "id")


def _cuts_of(key: np.ndarray, id_: np.ndarray, runs: np.ndarray) -> pa.RecordBatch:
    """One row per text with all its runs of string starts."""
    order = np.lexsort([id_, key])
    key, id_, runs = key[order], id_[order], runs.reshape(-1, 2)[order]
    edge = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (id_[1:] != id_[:-1])))
    return pa.RecordBatch.from_arrays(
        [pa.array(key[edge]), pa.array(id_[edge]),
         pa.array([part.tobytes() for part in np.split(runs, edge[1:])], pa.binary())], ["key", "id", "cuts"])


def dealt_strings(rows: DataFrame, asked: DataFrame, length: int, buckets: int, anchor_buckets: int,
                  frequent: np.ndarray) -> DataFrame:
    """(bucket, key, id, first, count, body): the stretches of text with the
    anchors that are ``asked`` for each key, packed by bucket, so that equal
    strings meet in one. Strings known to be cut go to negative buckets."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for block in blocks(batch, "text"):
                data, offsets = buffer_of(block.column("text"))
                first, count, doc, marks = anchor_runs(data, offsets, length)
                known = np.frombuffer(b"".join(b"".join(a) for a in block.column("anchors").to_pylist()), "<i8")
                some = np.isin(_code(marks, anchor_buckets), known)
                first, count, doc, marks = first[some], count[some], doc[some], marks[some]
                body = np.empty(len(first), object)
                body[:] = [data[a:a + n].tobytes() for a, n in zip(first.tolist(), (count + length - 1).tolist())]
                held.append((block.column("key").to_numpy()[doc], block.column("id").to_numpy()[doc],
                             (first - offsets[doc]).astype("<i4"), count.astype("<u2"),
                             (mix(marks) % np.uint64(buckets)).astype(np.int64), np.isin(marks, frequent),
                             hash_spans(padded(data), first, count + length - 1), body))
                size += int(count.sum()) + length * len(count)
                if size > MAX_HELD_BYTES:
                    yield from merge(*map(np.concatenate, zip(*held)))
                    held, size = [], 0
        if held:
            yield from merge(*map(np.concatenate, zip(*held)))

    def merge(key, id_, first, count, bucket, often, alike, body) -> Iterator[pa.RecordBatch]:
        # of equal stretches the smallest id's is sorted; the others are known to be cut
        cut = _is_later(alike, id_)
        body[cut], bucket[cut] = b"", ~(key[cut] % buckets)
        whole = cut | ~often
        yield pack(*[c[whole] for c in (key, id_, first, count, bucket, body)])
        rest = np.flatnonzero(~whole)
        part = np.cumsum(count[rest], dtype=np.int64) // MAX_APART
        for some in np.split(rest, np.flatnonzero(np.diff(part)) + 1):
            if len(some):
                yield take_apart(*[c[some] for c in (key, id_, first, count, body)])

    def take_apart(key, id_, first, count, body) -> pa.RecordBatch:
        data = b"".join(body)
        entry, inner, place = _strings_of(count.astype(np.int64), length)
        alike = hash_spans(padded(np.frombuffer(data, np.uint8)), place, np.full(len(place), length))
        cut = _is_later(alike, id_[entry])
        runs, number = _runs_of(cut, inner)
        sent = np.flatnonzero(~cut)
        string = np.empty(len(runs) + len(sent), object)
        string[:] = [b""] * len(runs) + [data[a:a + length] for a in place[sent].tolist()]
        both = np.append(runs, sent)
        owner = entry[both]
        return pack(key[owner], id_[owner], (first[owner] + inner[both]).astype("<i4"),
                    np.append(number, np.ones(len(sent), np.int64)).astype("<u2"),
                    np.append(~(key[entry[runs]] % buckets), (alike[sent] % np.uint64(buckets)).astype(np.int64)), string)

    def pack(key, id_, first, count, bucket, body) -> pa.RecordBatch:
        order = np.argsort(bucket, kind="stable")
        names, edge = np.unique(bucket[order], return_index=True)
        parts = np.split(order, edge[1:]) if len(order) else []
        columns = {"key": key, "id": id_, "first": first, "count": count}
        return pa.RecordBatch.from_arrays(
            [pa.array(names, pa.int64()), *[pa.array([v[p].tobytes() for p in parts], pa.binary()) for v in columns.values()],
             pa.array([b"".join(body[p]) for p in parts], pa.binary())], ["bucket", *columns, "body"])

    return rows.join(asked, "key").mapInArrow(
        send, "bucket long, key binary, id binary, first binary, count binary, body binary")


def repeated_strings(rows: DataFrame, texts: DataFrame, anchors: DataFrame, length: int, buckets: int,
                     anchor_buckets: int, frequent: np.ndarray) -> DataFrame:
    """(key, id, cuts): starts of strings that a text with a smaller id has too,
    as runs (first start, number of starts), two integers each.

    All columns of ``rows`` are used here, as they are where the cuts are made,
    so that Spark shuffles the rows once and reads that shuffle twice.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"key": "<i8", "id": "<i8", "first": "<i4", "count": "<u2", "body": "u1"}
        found = []
        for bucket, *columns in _receive(batches, kinds):
            if sum(len(f[0]) for f in found) > MAX_HELD:
                yield pack_cuts(*map(np.concatenate, zip(*found)))
                found = []
            key, id_, first, count, body = map(np.concatenate, columns)
            count = count.astype(np.int64)
            if bucket < 0:
                found.append((key, id_, first, count))
                continue
            entry, inner, place = _strings_of(count, length)
            order, new = sort_suffixes(np.append(body, np.zeros(PERIOD + 8, np.uint8)), place, length)
            group = np.cumsum(new) - 1
            least = np.minimum.reduceat(id_[entry[order]], np.flatnonzero(new))
            cut = np.zeros(len(entry), bool)
            cut[order] = id_[entry[order]] > least[group]
            runs, number = _runs_of(cut, inner)
            if len(runs):
                owner = entry[runs]
                found.append((key[owner], id_[owner], first[owner] + inner[runs], number))
        if found:
            yield pack_cuts(*map(np.concatenate, zip(*found)))

    def pack_cuts(key, id_, first, count) -> pa.RecordBatch:
        # a text has cuts in many buckets: they travel in one row per group of texts
        return _send(key % anchor_buckets, {"key": key, "id": id_, "runs": np.column_stack([first, count]).astype("<i4")})

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, *columns in _receive(batches, {"key": "<i8", "id": "<i8", "runs": "<i4"}):
            yield _cuts_of(*map(np.concatenate, columns))

    # of equal texts the first alone is searched; the others are cut as a whole
    firsts = texts.groupBy("content").agg(F.min(F.struct("id", "key")).alias("first"))
    asked = (anchors.groupBy("content").agg(F.collect_list("anchors").alias("anchors")).join(firsts, "content")
             .select("first.key", "anchors"))
    sent = dealt_strings(rows, asked, length, buckets, anchor_buckets, frequent)
    found = (sent.repartition("bucket").sortWithinPartitions("bucket")
             .mapInArrow(compare, "bucket long, key binary, id binary, runs binary"))
    return (found.repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(gather, "key long, id long, cuts binary"))


_RESULT = T.StructType([T.StructField("n_bytes", T.LongType()), T.StructField("n_removed", T.LongType()),
                        T.StructField("n_spans", T.LongType()), T.StructField("kept", T.BinaryType()),
                        T.StructField("has_text", T.BooleanType())])


def _cut(data: bytes, cuts: list[bytes] | None, length: int) -> dict:
    """``data`` without the bytes that the strings at ``cuts`` cover."""
    cover = np.zeros(len(data) + 1, np.int64)
    whole = np.array([0, len(data) - length + 1], "<i4").tobytes()
    runs = np.frombuffer(b"".join(c or whole for c in cuts or []), "<i4").reshape(-1, 2).astype(np.int64)
    np.add.at(cover, runs[:, 0], 1)
    np.add.at(cover, runs[:, 0] + runs[:, 1] + length - 1, -1)
    gone = np.cumsum(cover)[:-1] > 0
    kept_bytes = np.frombuffer(data, np.uint8)[~gone].tobytes() if len(runs) else data
    spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
    return {"n_bytes": len(data), "n_removed": int(gone.sum()), "n_spans": spans, "kept": kept_bytes}


def cut_repeated_passages(docs: DataFrame, keep: list[str], id_column: str = "doc_id", text: str = "text",
                          length: int = LENGTH, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Struct ``row`` with the columns ``keep``; ``n_bytes`` of the text,
    ``n_removed`` and ``n_spans`` (removed bytes and unbroken runs of them);
    ``kept``, the remaining bytes; and ``has_text``, false for a null text.

    Null and short texts lose nothing. A null id counts as larger than all
    others. Rows with the same id take nothing from each other. A cut may split
    a character that takes several bytes.
    """
    id_ = F.coalesce(column_ref(id_column).cast("long"), F.lit(_LAST_ID))
    body = F.coalesce(column_ref(text).cast("string"), F.lit(""))
    rows = docs.select(F.struct(F.lit(True).alias("_"), *[column_ref(c) for c in keep]).alias("row"), id_.alias("id"),
                       F.xxhash64(id_, body).alias("key"), column_ref(text).cast("string").alias("text"))
    texts = rows.select("key", "id", "text", F.xxhash64("text").alias("content")).where(F.octet_length("text") >= length)
    total = texts.agg(F.sum(F.octet_length("text"))).head()[0] or 0
    buckets = max(12, -(-total // bucket_bytes))
    anchor_buckets = max(12, buckets // ANCHOR_SHARE)
    copies = whole_copies(texts)
    cuts = repeated_strings(rows, texts, shared_anchors(texts, length, anchor_buckets), length, buckets, anchor_buckets,
                            frequent_anchors(texts, length, bucket_bytes))
    # no cuts in particular means all of the text
    cuts = cuts.union(copies.withColumn("cuts", F.unhex(F.lit(""))))
    cuts = cuts.groupBy("key").agg(F.collect_list(F.struct("id", "cuts")).alias("cuts"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                found = [_cut((t or "").encode(), c, length) | {"has_text": t is not None} for t, c in
                         zip(block.column("text").to_pylist(), block.column("cuts").to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [block.column("row"), *[pa.array([f[n] for f in found], k) for n, k in
                                            zip(_RESULT.names, (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.bool_()))]],
                    ["row", *_RESULT.names])

    own = F.transform(F.filter("cuts", lambda c: c["id"] == F.col("id")), lambda c: c["cuts"])
    joined = rows.join(cuts, "key", "left").select("row", "text", own.alias("cuts"))
    return joined.mapInArrow(apply, T.StructType([rows.schema["row"], *_RESULT.fields]))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses to documents with a smaller id."""
    found = cut_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"), ["doc_id"])
    return found.select(F.col("row.doc_id").alias("doc_id"), "n_bytes", "n_removed", "n_spans",
                        F.sha2("kept", 256).alias("kept_sha256"))


def keep_first_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with shortened texts, all other columns as they came.

    Bytes of characters that a cut has split go too. A null text stays null,
    and documents that are left without text stay as empty ones.
    """
    found = cut_repeated_passages(docs, [c for c in docs.columns if c != "text"])
    return found.select(*[F.when(F.col("has_text"), _readable("kept")).alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])


@F.pandas_udf(T.StringType())
def _readable(texts):
    return texts.map(lambda t: t.decode(errors="ignore"))
