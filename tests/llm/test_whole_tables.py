"""Corpus jobs over whole tables, each against a plain version of what it states."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken

from ledgerlint.llm import (byte_bpe, license_scan, quality_classifier, quality_rules, toxicity, url_filter, warc)

LOWER = {code: code + 32 for code in range(65, 91)}
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.fixture(params=["sf_small", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def read(spark, tables, name):
    return spark.read.parquet(f"{tables}/{name}.parquet").collect()


def values(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


def judged_plainly(url):
    """Host, path, rule and verdict, trying every rule."""
    _, found, rest = (url or "").partition("://")
    host = re.split(r"[/?#]", rest, maxsplit=1)[0] if found else ""
    path = re.split(r"[?#]", rest[len(host):], maxsplit=1)[0] if found else ""
    host = host.translate(LOWER)
    fits = [(len(h + p), h + p, verdict) for h, p, verdict in url_filter.RULES
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, rule, verdict = max(fits, default=(0, None, "allow"))
    return host, path, rule, verdict


def test_urls(spark, tables):
    want = sorted(((r.page_id, *judged_plainly(r.url)) for r in read(spark, tables, "pages")), key=repr)
    assert values(url_filter.url_filter(spark, tables), "page_id", "host", "path", "rule", "verdict") == want


def test_archives(spark, tables):
    pages = [(r.page_id, (r.html or "").encode()) for r in read(spark, tables, "pages")]
    latest = {}
    for page, body in pages:
        latest[body] = max(page, latest.get(body, page))
    want = [(page, len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(),
             *(("response", None) if latest[body] == page else ("revisit", latest[body]))) for page, body in pages]
    found = warc.warc_round_trip(spark, tables)
    assert values(found, "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to") == sorted(want, key=repr)


def licenses_plainly(text):
    words = WORD.findall((text or "").translate(LOWER))
    places = [(at, label) for label, phrase in license_scan.PHRASES for at in range(len(words))
              if words[at:at + len(phrase.split())] == phrase.split()]
    starts = [at for at, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def test_license_phrases(spark, tables):
    want = sorted(((r.doc_id, *licenses_plainly(r.text)) for r in read(spark, tables, "documents")), key=repr)
    found = license_scan.license_scan(spark, tables)
    assert values(found, "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels") == want
    for r in found.collect():
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def counted_plainly(text):
    text = text or ""
    word = re.compile(r"[^\x20\x09-\x0D]+")
    words = word.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = Counter(line for line in text.split("\n") if word.search(line))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(n - 1 for n in lines.values()),
            len(repeated), len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_rule_counts(spark, tables):
    want = sorted(((r.doc_id, *counted_plainly(r.text)) for r in read(spark, tables, "documents")), key=repr)
    found = quality_rules.quality_rules(spark, tables)
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert values(found, "doc_id", *columns) == want
    assert found.where("kept AND base_failed").count() == 0


def test_token_digests(spark, tables):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    encoding = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = []
    for r in read(spark, tables, "documents"):
        ids = encoding.encode_ordinary(r.text or "")
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        want.append((r.doc_id, len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256((r.text or "").encode()).hexdigest()))
    assert values(byte_bpe.byte_bpe(spark, tables), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == sorted(want, key=repr)


@pytest.mark.parametrize("job, parts, held", [(quality_classifier.quality_classifier, 3, 1), (toxicity.toxicity, 5, 0)])
def test_every_document_is_scored(spark, tables, job, parts, held):
    found = job(spark, tables).collect()
    assert sorted(r.doc_id for r in found) == sorted(r.doc_id for r in read(spark, tables, "documents"))
    for r in found:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % parts == held)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5)


def test_votes_match_a_plain_search():
    random = np.random.default_rng(3)
    counts = random.poisson(0.02, (80, quality_classifier.TERMS)).astype(np.float32)
    labels = (np.arange(60) % 3 == 0).astype(np.float32)
    voters = quality_classifier.Voters(counts[:60], labels)
    for row, score in zip(counts[60:], voters.vote(counts[60:], neighbours=7)):
        own = np.log1p(row) * voters.rarity @ voters.axes
        near = sorted(((own @ v / np.linalg.norm(own), label) for v, label in zip(voters.vectors, labels)), reverse=True)[:7]
        weights = [max(cosine, 0) ** 4 for cosine, _ in near]
        want = (sum(w * label for w, (_, label) in zip(weights, near)) + 1e-6 * labels.mean()) / (sum(weights) + 1e-6)
        assert abs(score - want) < 1e-3
