"""Search, infilling and shards against plain versions of what they compute, on small odd rows."""

import hashlib
import math
import random
import re
import tempfile
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerlint.llm import fill_in_middle, lexical_search, shards

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


# shards -------------------------------------------------------------------

def jump_plainly(key, count):
    shard, following = -1, 0
    while following < count:
        shard = following
        key = (key * 2862933555777941757 + 1) % 2**64
        following = int((shard + 1) * (float(1 << 31) / float((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("count", [1, 8, 11, 100_001])
def test_jumps_match_the_published_loop(spark, count):
    pick = random.Random(count)
    keys = [0, 1, -1, 2**63 - 1, -2**63, *[pick.getrandbits(64) - 2**63 for _ in range(300)]]
    found = spark.createDataFrame([(k,) for k in keys], "k long").select("k", shards.jump_shards(F.col("k"), count).alias("s"))
    for row in found.select("k", "s.*").collect():
        assert (row.shard, row.grown_shard) == (jump_plainly(row.k % 2**64, count), jump_plainly(row.k % 2**64, count + 1))


def test_slots_have_no_gaps(spark, odd_docs, no_docs):
    docs = odd_docs.unionByName(spark.range(1000).selectExpr("id AS doc_id", "'same' AS text", "'x' AS lang", "'x' AS row"))
    rows = shards.assign_shards(docs, ["doc_id", "row"]).collect()
    assert len(rows) == 1009
    for shard in range(8):
        own = [r.slot for r in rows if r.shard == shard]
        assert sorted(own) == list(range(len(own))) and 80 < len(own) < 180
    assert all(r.grown_shard in (r.shard, 8) for r in rows)
    sizes = {(r.row.doc_id, r.size, r.text_crc32) for r in rows}
    assert {(3, 1, 0), (4, 1, 0), (7, 50_001, zlib.crc32(b"a" * 50_000))} <= sizes
    assert shards.assign_shards(no_docs, []).count() == 0


def test_written_shards_hold_every_row(spark, odd_docs):
    docs = odd_docs.withColumn("shard", F.lit("clash"))
    path = tempfile.mkdtemp(prefix="shards-") + "/out"
    shards.write_shards(docs, path, shards=3)
    back = spark.read.parquet(path)
    assert sorted(back.columns) == sorted(docs.columns)
    want = {(r.doc_id, jump_plainly(r.doc_id or 0, 3)) for r in odd_docs.collect()}
    assert back.count() == odd_docs.count() and {(r.doc_id, r.shard) for r in back.collect()} == want


# infilling ----------------------------------------------------------------

def rearranged_plainly(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * k:8 * k + 8], 16) for k in range(4))
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return len(units), "plain", None, None, text
    if h4 % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilling_matches_brute_force(spark):
    pick = random.Random(4)
    parts = ["word", "Ünï", "😀", "\n", " ", "<", "S>", "<P", ">", "x" * 40, "1,5", "\u0000"]
    texts = {i: "".join(pick.choices(parts, k=pick.choice([1, 5, 60, 900]))) for i in range(120)}
    texts |= {200: None, 201: "", 202: "one <M> two", 203: "ab é " * 200_000, 204: "a" * 600_000, 205: "<S<S>"[:4]}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = fill_in_middle.fill_in_middle(docs, ["doc_id"])
    back = fill_in_middle.restored(F.col("output"), F.col("form"))
    forms = set()
    for row in found.withColumn("back", back).collect():
        text = texts[row.row.doc_id]
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.output) == rearranged_plainly(row.row.doc_id, text)
        assert row.back == (text or "")
        forms.add(row.form)
    assert forms == {"plain", "psm", "spm"}


def test_skip_list_finds_every_unit():
    pick = random.Random(2)
    text = "".join(pick.choices(["ab", "é", " ", "c", "\n"], k=5000))
    starts = [m.start() for m in re.finditer(r"[A-Za-z]+|[^A-Za-z]", text)]
    units = fill_in_middle.UnitSkipList(text)
    assert len(units.lanes) > 1 and units.units == len(starts)
    assert [units.character_of(k) for k in range(len(starts) + 1)] == [*starts, len(text)]


def test_infilling_of_odd_rows(odd_docs, no_docs):
    assert fill_in_middle.fill_in_middle(odd_docs, ["row", "doc_id"]).count() == odd_docs.count()
    assert fill_in_middle.fill_in_middle(no_docs, ["doc_id"]).count() == 0


# search -------------------------------------------------------------------

def ranked_plainly(texts, items, top):
    docs = {i: Counter(TERM.findall(lower(t))) for i, t in texts.items()}
    docs = {i: c for i, c in docs.items() if c}
    count, length = len(docs), sum(sum(c.values()) for c in docs.values())
    df = Counter(t for c in docs.values() for t in c)
    out = []
    for name, text in items.items():
        scores = []
        for i, c in docs.items():
            m = 10 + 90 * sum(c.values()) * count // length
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(TERM.findall(lower(text))) if t in c)
            if score > 0:
                scores.append((-score, i))
        out += [(name, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top])]
    return sorted(out)


@pytest.mark.parametrize("item_bytes, bucket", [(1 << 20, 4096), (300, 16)])
def test_ranking_matches_brute_force(spark, monkeypatch, item_bytes, bucket):
    monkeypatch.setattr(lexical_search, "BUCKET", bucket)
    pick = random.Random(6)
    words = ["".join(pick.choices("abcdeÉ7", k=pick.randint(1, 4))) for _ in range(300)]
    prose = lambda n: ", ".join(pick.choices(words, [1 / (k + 1) for k in range(300)], k=n))
    texts = {i: prose(pick.choice([1, 8, 40, 200])) for i in range(400)}
    texts |= {500: texts[3], 501: texts[3], 502: None, 503: "", 504: "?!", 505: prose(20_000)}
    items = {f"i{k}": prose(pick.choice([1, 5, 30])) for k in range(20)} | {"copy": texts[3], "none": "absent", "null": None, "": "..."}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    asked = spark.createDataFrame(list(items.items()), "item_id string, text string")
    found = lexical_search.search_documents(docs, asked, item_bytes=item_bytes, sample_rows=100)
    assert sorted(tuple(r) for r in found.collect()) == ranked_plainly(texts, items, 10)


def test_ranking_of_odd_rows(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, "alpha"), (1, "ALPHA tau"), (None, "id")], "item_id long, text string")
    got = [tuple(r)[:3] for r in lexical_search.search_documents(odd_docs, items).orderBy("item", "rank").collect()]
    assert got == [(None, 1, None), (1, 1, 1), (1, 2, 2), (1, 3, None)]
    assert lexical_search.search_documents(no_docs, items).count() == 0
    assert lexical_search.search_documents(odd_docs, items.limit(0)).count() == 0
