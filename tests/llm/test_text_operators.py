"""Each operator against a plain version of what it computes, on small odd rows."""

import base64
import hashlib
import os
import random
import re
import tempfile
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerlint.llm import (byte_bpe, decontamination, license_scan, near_duplicates, quality_classifier, quality_rules,
                            repeated_passages, toxicity, url_filter, warc)

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def rows_of(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


# passages cut out ---------------------------------------------------------

def cut_plainly(texts, length):
    """{id: (bytes, removed, spans, what is left)} for texts by id."""
    seen, out = {}, {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = [False] * len(data)
        for k in range(len(data) - length + 1):
            if seen.setdefault(data[k:k + length], i) < i:
                gone[k:k + length] = [True] * length
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    return out


def test_repeated_passages_match_brute_force(spark):
    pick = random.Random(3)
    words = [''.join(pick.choices("abcdé", k=pick.randint(1, 7))) for _ in range(60)]
    prose = lambda n: " ".join(pick.choices(words, k=n))
    shared = [prose(25) for _ in range(4)]
    texts = {i: " ".join(pick.choice([prose(pick.randint(1, 40)), pick.choice(shared)]) for _ in range(4)) for i in range(60)}
    texts |= {60: texts[3], 61: texts[3], 62: "ab" * 400, 63: "ab" * 300, 64: None, 65: "", 66: "é" * 60}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = repeated_passages.cut_repeated_passages(docs, ["doc_id"], bucket_bytes=500)
    got = {r.row.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found.collect()}
    assert got == cut_plainly(texts, repeated_passages.LENGTH)


def test_anchors_of_a_block_take_little_memory():
    texts = np.random.default_rng(2).integers(97, 123, 1 << 21, np.uint8)
    tracemalloc.start()
    try:
        first, count, doc, _ = repeated_passages.anchor_runs(texts, np.arange(0, (1 << 21) + 1, 2048), 50)
        assert tracemalloc.get_traced_memory()[1] < 15 * len(texts)
    finally:
        tracemalloc.stop()
    # every string of 50 bytes within a document belongs to one run
    assert (np.bincount(doc, count) == 2048 - 49).all() and (first // 2048 == doc).all()


def test_a_passage_of_all_texts_fills_no_bucket(spark):
    pick = random.Random(5)
    own = lambda: "".join(pick.choices("abcdefgh ", k=90))
    passage = "".join(pick.choices("ijklmnop ", k=70))
    texts = {i: own() + passage + own() for i in range(1500)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = repeated_passages.cut_repeated_passages(docs, ["doc_id"], bucket_bytes=20_000)
    got = {r.row.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found.collect()}
    assert got == cut_plainly(texts, repeated_passages.LENGTH)

    rows = docs.selectExpr("doc_id AS key", "doc_id AS id", "text")
    frequent = repeated_passages.frequent_anchors(rows, 50, 20_000)
    marks = [repeated_passages.anchor_runs(np.frombuffer(t.encode(), np.uint8), np.array([0, len(t)]), 50)[3]
             for t in (texts[0], texts[1])]
    shared = repeated_passages._code(np.intersect1d(*marks), 12).tobytes()
    asked = rows.select("key").withColumn("anchors", F.array(F.lit(shared)))

    def largest(often):
        dealt = repeated_passages.dealt_strings(rows, asked, 50, 64, 12, often)
        return dealt.groupBy("bucket").agg(F.sum(F.octet_length("body")).alias("n")).agg(F.max("n")).head()[0]
    assert largest(frequent) < largest(frequent[:0]) / 2


def test_suffixes_are_sorted_by_their_bytes():
    pick = np.random.default_rng(1)
    data = pick.choice(np.frombuffer(b"ab", np.uint8), 3000)
    data[1000:1400] = data[:400]
    starts = np.arange(len(data) - 50)
    room = np.append(data, np.zeros(15, np.uint8))
    order, new = repeated_passages.sort_suffixes(room, starts, 50)
    strings = [data[s:s + 50].tobytes() for s in starts[order]]
    assert strings == sorted(strings)
    assert new.tolist() == [k == 0 or strings[k] != strings[k - 1] for k in range(len(strings))]


def test_repeated_passages_of_odd_rows(odd_docs, no_docs):
    kept = repeated_passages.keep_first_passages(odd_docs)
    assert kept.columns == odd_docs.columns
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert texts[2] == "" and texts[3] is None and texts[7] == "a" * 50_000
    assert kept.count() == odd_docs.count()
    assert repeated_passages.keep_first_passages(no_docs).count() == 0


# URLs ---------------------------------------------------------------------

def test_urls_are_judged_by_the_longest_rule(spark):
    urls = ["http://A.Example.NET/en/x", "http://example.net/de", "http://example.net", "https://x.example.com/de/?q=/",
            "http://notexample.com/de/", "http://w.org/fr/a#b", None, "no scheme", "http://.net/", "http://a.net/a\nb"]
    rules = spark.createDataFrame(url_filter.RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls + urls[:1])], "page_id long, url string, rule string")
    found = url_filter.judge_urls(pages, rules)
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found.collect()}
    assert found.count() == len(urls) + 1
    assert got[0] == ("a.example.net", "/en/x", "example.net/en/", "allow") == got[10]
    assert got[1] == ("example.net", "/de", "net/", "block")
    assert got[2] == ("example.net", "", None, "allow")
    assert got[3] == ("x.example.com", "/de/", "example.com/de/", "block")
    assert got[4][2:] == (None, "allow") and got[5][2:] == ("org/fr/", "allow")
    assert got[6] == got[7] == ("", "", None, "allow")
    assert got[8][2] == "net/" and got[9][1:3] == ("/a\nb", "net/")
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0
    assert url_filter.judge_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == len(urls) + 1


# archives -----------------------------------------------------------------

def test_archives_round_trip(spark):
    # invented pages
    pages = [(1, "http://a/", "same"), (2, "http://b/\r\nX: y", "same"), (2500, "http://c/", "same"), (4, None, None),
             (5, "u", ""), (6, "u", "é\r\n\r\nWARC/1.1\r\n" * 2000), (2500, "http://c/", "same"), (None, "u", "same")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    names = []
    for _ in range(2):
        folder = tempfile.mkdtemp(prefix="warc-") + "/out"
        manifest = warc.write_archives(table.repartition(3), folder, file_bytes=100)
        got = [tuple(r) for r in warc.read_archives(manifest, folder).drop("url").collect()]
        names.append({f: hashlib.sha256(open(f"{folder}/{f}", "rb").read()).hexdigest() for f in os.listdir(folder) if f.endswith(".gz")})
    assert names[0] == names[1] and len(names[0]) > 2
    digest = lambda t: base64.b32encode(hashlib.sha1((t or "").encode()).digest()).decode()
    want = [(1, 4, digest("same"), "revisit", 2500), (2, 4, digest("same"), "revisit", 2500),
            (2500, 4, digest("same"), "response", None), (2500, 4, digest("same"), "revisit", 2500),
            (4, 0, digest(""), "revisit", 5), (5, 0, digest(""), "response", None),
            (6, len(pages[5][2].encode()), digest(pages[5][2]), "response", None), (None, 4, digest("same"), "response", None)]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_shards_hold_equally_many_pages(spark):
    # sparse ids, a far outlier and pages without an id
    ids = [k * 1_000_003 for k in range(200)] + list(range(7, 100)) + [1 << 60] + [None] * 90
    pages = spark.createDataFrame([(i, f"http://{k}/", f"page {k}") for k, i in enumerate(ids)], "page_id long, url string, html string")
    for parts in (1, 5):
        folder = tempfile.mkdtemp(prefix="warc-") + "/out"
        manifest = warc.write_archives(pages.repartition(parts), folder, shard_pages=50)
        records = [r.records for r in manifest.orderBy("file").collect()]
        assert records[:6] == [50, 50, 50, 50, 50, 44] and sum(records[6:]) == 90 and len(records) == 8
    found = warc.read_archives(manifest, folder)
    assert found.count() == len(ids) and found.rdd.getNumPartitions() == 8


def test_archives_of_no_pages(spark):
    folder = tempfile.mkdtemp(prefix="warc-") + "/out"
    manifest = warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert warc.read_archives(manifest, folder).count() == 0


# tokens -------------------------------------------------------------------

@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))


@pytest.mark.parametrize("text", [
    "", " ", "It's  10\n\n o'clock é😀 ", "word  two\n" * 50, "a" * 300, " " * 300 + "x", "ab1!?" * 90, "x   y\x1c z" * 40])
def test_long_texts_split_at_safe_places(ranks, text):
    codec = byte_bpe.Codec(ranks, part_chars=17)
    ids = codec.encode(text)
    assert ids == codec.encoding.encode_ordinary(text)
    assert codec.decode(ids) == text.encode()


def test_tokens_of_odd_rows(odd_docs, no_docs):
    tokens = byte_bpe.tokenize_documents(odd_docs, os.environ["TOKENIZER_DIR"])
    assert tokens.count() == odd_docs.count()
    assert {r.n_tokens for r in tokens.where("doc_id in (3, 4)").collect()} == {0}
    assert byte_bpe.token_digests(no_docs).count() == 0


def test_tokens_are_checked_where_they_are_made(spark, odd_docs, ranks, monkeypatch):
    tokens = byte_bpe.tokenize_documents(odd_docs, os.environ["TOKENIZER_DIR"])
    plan = tokens._jdf.queryExecution().executedPlan().toString()
    # a second Python step would need a second worker, with its own ranks, for each task
    assert plan.count("MapInArrow") == 1 and "EvalPython" not in plan
    codec = byte_bpe.Codec(ranks)
    codec.decode = lambda ids: b"?"
    monkeypatch.setattr(byte_bpe, "_in_workers", lambda *_: lambda: codec)
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    monkeypatch.setattr(byte_bpe, "map_documents", lambda docs, text, keep, compute, fields: compute)
    with pytest.raises(ValueError, match="do not decode"):
        byte_bpe.encode_texts(docs, ranks, [], check=True)(pa.array(["some text"]))


# licenses -----------------------------------------------------------------

def test_licenses(spark, odd_docs, no_docs):
    notice = license_scan.NOTICES[0][1].replace("any person", "any other person").replace(" ", ", ")
    texts = ["Under the MIT\nLicense or MIT-license.", "mit", "The GNU General Public License", notice, None, "Licensed under CC BY-NC 4.0.",
             "mit license " * 3]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect()}
    assert (got[0].n_words, got[0].n_base, got[0].first_word, got[0].last_word, got[0].labels) == (7, 2, 2, 5, "mit")
    assert (got[1].n_base, got[1].first_word, got[1].labels, got[1].score) == (0, None, "", 0.0)
    assert got[2].base_labels == "gpl" and got[4].n_words == 0 and got[6].n_base == 3
    assert got[3].base_labels == "" and got[3].labels == "mit" and 0.85 <= got[3].score < 1
    assert got[5].labels == "cc-by-nc"
    # the notice's word pairs in reverse order, and spread over a long text
    words = license_scan.NOTICES[0][1].split()
    pairs = [" ".join(words[k:k + 2]) for k in range(len(words) - 1)]
    filler = " ".join(f"w{k}" for k in range(3))
    odd = [" ".join(reversed(pairs)), f" {filler} ".join(pairs), "so " * 30 + " ".join(words) + " so" * 30]
    made = docs.sparkSession.createDataFrame(list(enumerate(odd)), "doc_id long, text string")
    assert {r.doc_id: r.labels for r in license_scan.scan_licenses(made).collect()} == {0: "", 1: "", 2: "mit"}
    assert license_scan.scan_licenses(odd_docs).count() == odd_docs.count()
    assert license_scan.scan_licenses(no_docs).count() == 0


# benchmark passages -------------------------------------------------------

@pytest.mark.parametrize("part_bytes", [1 << 20, 60])
def test_benchmark_passages_match_brute_force(spark, part_bytes):
    pick = random.Random(5)
    prose = lambda n: " ".join(pick.choices(["uno", "dos", "tres", "Ñu", "5"], k=n))
    items = {f"i{k}": prose(pick.choice([3, 12, 13, 14, 30])) for k in range(8)}
    texts = {k: "; ".join([prose(20), pick.choice(list(items.values())).upper().replace("Ñ", "Ñ"), prose(9)]) for k in range(30)}
    texts |= {30: None, 31: "", 32: "other words"}
    tests = spark.createDataFrame([*items.items(), ("null", None), ("none", "...")], "item_id string, text string")
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = decontamination.find_test_passages(docs, tests, ["doc_id"], part_bytes=part_bytes)
    for row in found.collect():
        words, hit, names = WORD.findall(lower(texts[row.row.doc_id])), set(), set()
        for name, text in items.items():
            own = WORD.findall(lower(text))
            m = min(13, len(own))
            for a in range(len(own) - m + 1):
                for b in range(len(words) - m + 1):
                    if words[b:b + m] == own[a:a + m]:
                        hit.update(range(b, b + m))
                        names.add(name)
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(names))
        covered = set()
        for m in row.matches:
            own = WORD.findall(lower(items[m.item]))[m.item_word:m.item_word + m.n_words]
            assert own == words[m.first_word:m.first_word + m.n_words] and len(own) == m.n_words
            covered.update(range(m.first_word, m.first_word + m.n_words))
        assert covered == hit
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))


@pytest.mark.parametrize("part_bytes", [1 << 20, 90])
def test_touching_passages_are_separate_matches(spark, part_bytes):
    a, b = (" ".join(f"{c}{k}" for k in range(20)) for c in "ab")
    tests = spark.createDataFrame([("a", a), ("b", b), ("so", "so " * 40)], "item_id string, text string")
    docs = spark.createDataFrame([(1, f"x {a} {b} y {a[9:]}"), (2, "so " * 5000)], "doc_id long, text string")
    found = {r.row.doc_id: r for r in decontamination.find_test_passages(docs, tests, ["doc_id"], part_bytes=part_bytes).collect()}
    assert [tuple(m) for m in found[1].matches] == [("a", 1, 20, 0), ("b", 21, 20, 0), ("a", 42, 17, 3)]
    assert found[2].n_hit == 5000 and len(found[2].matches) < 1000


def test_contaminated_documents_are_dropped(spark, odd_docs, no_docs):
    tests = spark.createDataFrame([("1", "delta epsilon zeta")], "item_id string, text string")
    kept = decontamination.drop_contaminated(odd_docs, tests)
    assert kept.columns == odd_docs.columns
    assert rows_of(kept, "doc_id") == [(3,), (4,), (5,), (6,), (7,), (7,)]
    assert decontamination.drop_contaminated(odd_docs, tests.limit(0)).count() == odd_docs.count()
    assert decontamination.drop_contaminated(no_docs, tests).count() == 0


# near-duplicates ----------------------------------------------------------

def test_fingerprint_is_the_majority_of_shingle_hashes():
    words = "the quick brown fox jumps over the quick brown fox".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), seed=42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert near_duplicates.fingerprint("The  quick brown\nfox JUMPS over the quick brown fox") % (1 << 64) == want
    assert near_duplicates.fingerprint(None) == near_duplicates.fingerprint(" \n") == 0
    assert near_duplicates.fingerprint("One two") % (1 << 64) == xxhash.xxh64_intdigest(b"one two", seed=42)


def test_groups_of_fingerprints_match_brute_force(spark):
    pick = random.Random(7)
    prints = [pick.getrandbits(64) for _ in range(40)]
    for _ in range(160):  # chains of one to three changed bits
        prints.append(pick.choice(prints[-30:]) ^ sum({1 << pick.randrange(64) for _ in range(pick.randint(1, 3))}))
    nodes = {p: i for i, p in reversed(list(enumerate(prints)))}
    group = {i: i for i in nodes.values()}
    for _ in nodes:
        for p, i in nodes.items():
            for q, j in nodes.items():
                if bin(p ^ q).count("1") <= 2:
                    group[i] = group[j] = min(group[i], group[j])
        if all(group[i] == group[group[i]] for i in group) and all(
                group[i] == group[j] for p, i in nodes.items() for q, j in nodes.items() if bin(p ^ q).count("1") <= 2):
            break
    signed = [(i, p - (1 << 64) if p >> 63 else p) for p, i in nodes.items()]
    frame = spark.createDataFrame(signed, "id long, fingerprint long")
    linked = near_duplicates.connect(near_duplicates.link_fingerprints(frame))
    got = {i: i for i in group} | {r.id: r.component for r in linked.collect()}
    assert got == group


def test_one_document_of_each_group_stays(odd_docs, no_docs):
    kept = near_duplicates.keep_one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns
    assert rows_of(kept, "doc_id") == [(1,), (3,), (6,), (7,), (7,), (None,)]
    assert near_duplicates.keep_one_of_each_group(no_docs).count() == 0

    # one id with a copy and a text of its own, and copies without an id
    prose = ["one two three four five six", "seven eight nine ten eleven twelve"]
    rows = [(1, prose[0]), (2, prose[0]), (2, prose[1]), (None, prose[0]), (None, prose[1] + " more words follow here")]
    kept = near_duplicates.keep_one_of_each_group(no_docs.sparkSession.createDataFrame(rows, "doc_id long, text string"))
    assert rows_of(kept, "doc_id", "text") == sorted([rows[0], rows[2], rows[4]], key=str)


# models -------------------------------------------------------------------

@pytest.fixture(scope="module")
def labelled(spark):
    """Invented prose, some of it junk, some with a rude word."""
    pick, rows = random.Random(9), []
    for i in range(400):
        words = ["".join(pick.choices("aeinorst", k=pick.randint(2, 7))) for _ in range(60)]
        junk, rude = i % 5 == 0, i % 4 == 1
        if rude:
            words[pick.randrange(60)] = words[pick.randrange(60)] = "blockhead"
        rows.append((i, " | ".join(words) if junk else " ".join(words) + ".", int(not junk), int(rude)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")


@pytest.mark.parametrize("operator, label", [(toxicity, "toxic"), (quality_classifier, "quality")])
def test_models_tell_held_out_rows_apart(labelled, odd_docs, no_docs, operator, label):
    model = operator.fit(labelled, labelled.where("doc_id % 3 > 0"), label=label)
    scored = operator.score_texts(labelled.where("doc_id % 3 = 0"), model, [label]).collect()
    assert np.mean([(r.score >= 0.5) == r.row[label] for r in scored]) > 0.95
    odd = operator.score_texts(odd_docs, model, ["doc_id"]).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r.score <= 1 for r in odd)
    assert operator.score_texts(no_docs, operator.fit(labelled, labelled.limit(0), label=label), []).count() == 0


def test_quality_rules_keep_good_documents(labelled, odd_docs, no_docs):
    kept = quality_rules.keep_good_documents(labelled, labelled)
    assert kept.columns == labelled.columns
    assert kept.where("quality = 0").count() <= 4 and kept.where("quality = 1").count() >= 315
    assert rows_of(quality_rules.keep_good_documents(odd_docs, labelled.limit(0)), "doc_id") == [(1,), (2,), (None,)]
    assert quality_rules.keep_good_documents(no_docs, labelled).count() == 0


def test_quality_rules_learn_from_every_labelled_row(spark):
    # texts made up for the test
    good = [(i, "plain words in a row that say little about anything at all " * 2) for i in range(6000)]
    bad = [(i, "# | # | # | # | # | # | # | # | # | # | # | #") for i in range(6000, 6500)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string").repartition(4)
    seen = spark.sparkContext.accumulator(0)
    grown = quality_rules.calibrate

    def counted(steps, good, bad, *rest):
        seen.add(int(good.sum() + bad.sum()))
        return grown(steps, good, bad, *rest)

    labels = docs.selectExpr("doc_id", "int(doc_id < 6000) AS quality")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(quality_rules, "calibrate", counted)
        quality_rules.fit(docs, labels)
    halves = labels.selectExpr("quality = 1 AND pmod(xxhash64(doc_id), 2) = 0 AS grows")
    assert seen.value == halves.where("NOT grows").count() > 3000


def test_rule_counts_match_a_plain_count():
    text = "a b c d e f\na b c d e f\n\n \nx € | y\na b c d e f"
    found = quality_rules.rule_statistics(pa.array([text, None, "b a c d e a b c d e", text]))
    assert [found[c].tolist() for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [
        [22, 0, 10, 22], [22, 0, 10, 22], [1, 0, 0, 1], [2, 0, 0, 2], [18, 0, 0, 18]]
