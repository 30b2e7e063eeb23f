"""Payment whitelist: digest vectors and a brute-force model of the whole check."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlint.functions.hashing import iterated_sha512
from ledgerlint.operators import whitelist as op
from ledgerlint.plans import whitelist as plans


def h(text: str, n: int) -> str:
    for _ in range(max(n, 1)):
        text = hashlib.sha512(text.encode()).hexdigest()
    return text


@pytest.mark.parametrize("text,n,prefix", [
    ("20250922" + "1234563218" + "61109010140000071219812874", 1, "93b08380a651777f"),
    ("20250922" + "1234563218" + "61109010140000071219812874", 3, "0dda228a79823d63"),
    ("20250922" + "1234563218" + "XX109010140000XXXXXXXXXXXX", 3, "589f321ef030025d"),
    ("20250922" + "1234563218", 3, "9786a22b457668ba"),
    ("20250922" + "1234563218", 5000, "384a537670d34a69"),
])
def test_iterated_digest(spark, text, n, prefix):
    got = spark.range(1).select(iterated_sha512(F.lit(text), F.lit(n)).alias("d")).first().d
    assert got.startswith(prefix) and got == h(text, n)


def brute_force(tables: str) -> dict:
    """Plain-Python model of the check, line by line."""
    read = lambda name: pd.read_parquet(os.path.join(tables, f"{name}.parquet"))
    items = read("proposal_ledger_item").drop_duplicates(["company", "proposal_id", "proposal_item_id"])
    sup = read("supplier_info")
    polish = set(sup.loc[sup["country"] == "POLAND", "supplier_id"])
    docs = read("whitelist_docs").drop_duplicates(["snapshot_date", "file_no"]).sort_values(["snapshot_date", "file_no"])
    days = {}
    for date, grp in docs.groupby("snapshot_date"):
        index, masks, rounds = set(), [], None
        for i, body in enumerate(grp["body"]):
            try:
                doc = json.loads(body)
            except ValueError:
                doc = None
            if not isinstance(doc, dict):
                if i == 0:
                    rounds = 1
                continue
            if i == 0:
                raw = (doc.get("naglowek") or {}).get("liczbaTransformacji")
                try:
                    rounds = int(str(raw).strip()) if raw is not None and str(raw).strip().lstrip("+-").isdigit() else 1
                except ValueError:
                    rounds = 1
                rounds = rounds if rounds > 0 else 1
            for key in ("skrotyPodatnikowCzynnych", "skrotyPodatnikowZwolnionych"):
                for x in doc.get(key) or []:
                    if isinstance(x, str) and x.strip():
                        index.add(x.strip())
            for key in ("maski", "maskiRachunkowWirtualnych", "maskiRachunkiWirtualne"):
                for x in doc.get(key) or []:
                    if isinstance(x, str) and len(x.strip()) == 26 and all(c in "0123456789XY" for c in x.strip()):
                        masks.append(x.strip())
        days[date] = (index, masks, rounds or 1)
    out = {}
    for r in items.itertuples():
        if r.identity not in polish:
            continue
        nip = "".join(c for c in (r.tax_id_number or "") if c in "0123456789") or None
        if nip is None:
            continue
        digits = "".join(c for c in (r.address_id or "") if c in "0123456789")
        account = digits if len(digits) == 26 else None
        index, masks, n = days.get(r.proposal_date, (set(), [], 1))
        d = r.proposal_date.strftime("%Y%m%d")
        verdict = None
        if account:
            direct = h(d + nip + account, n)
            if direct in index:
                verdict = ("direct", direct)
            else:
                for m in masks:
                    if all(not m[i].isdigit() or m[i] == account[i] for i in range(2, 10)):
                        masked = "".join(account[i] if c == "Y" else c for i, c in enumerate(m))
                        mh = h(d + nip + masked, n)
                        if mh in index:
                            verdict = ("mask", mh)
                            break
        if verdict is None:
            verdict = (None, h(d + nip, n))
        out[(r.company, r.proposal_id, r.proposal_item_id)] = verdict
    return out


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_check_matches_brute_force(spark, request, which):
    tables = request.getfixturevalue(which)
    want = brute_force(tables)
    got = {(r.company, r.proposal_id, r.proposal_item_id): (r.matched_by, r.hash)
           for r in plans.whitelist_check(spark, tables).collect()}
    assert got == want
    assert {m for m, _ in want.values()} >= {"direct", None}


def test_summary_adds_up(spark, sf_small):
    rows = plans.whitelist_summary(spark, sf_small).collect()
    assert all(r.lines == r.skipped + r.listed + r.not_listed for r in rows)
    assert sum(r.lines for r in rows) == plans.payment_lines(spark, sf_small).count()


def test_publish_reuses_a_complete_day(spark, sf_small):
    first = plans.publish_whitelist(spark, sf_small)
    again = plans.publish_whitelist(spark, sf_small)
    want = plans.whitelist_index(spark, sf_small).where("snapshot_date = date'2026-09-15'")
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, want.collect()))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, want.collect()))


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_inputs_match_reference_sql(spark, request, which):
    from ledgerlint import sql
    from tests.oracle import assert_same
    tables = request.getfixturevalue(which)
    assert_same(plans.payment_lines(spark, tables), tables, sql.reference_sql("payment_lines"))
    assert_same(plans.whitelist_index(spark, tables), tables, sql.reference_sql("whitelist_index"))
    assert_same(plans.read_whitelist(spark, tables), tables, sql.reference_sql("read_whitelist"))


def test_repeated_masks_are_tried_once_and_hit_at_every_place(spark):
    # account, tax number and digest are made up for this test
    day, nip, account, mask = dt.date(2026, 9, 1), "1234563218", "61109010140000071219812874", "XX10901014YYYYXXXXXXXXXXXX"
    lines = spark.createDataFrame([(day, nip, account, False)], "proposal_date date, nip string, account string, skipped boolean")
    days = spark.createDataFrame([(day, 2)], "snapshot_date date, rounds int")
    index = spark.createDataFrame([(day, h("20260901" + nip + "XX109010140000XXXXXXXXXXXX", 2))], "snapshot_date date, hash string")
    masks = spark.createDataFrame([(day, k, mask if k % 2 else "XX" + "9" * 24) for k in range(1, 8)],
                                  "snapshot_date date, mask_pos int, mask string")
    once = op.first_places(masks)
    assert sorted((r.mask_pos, r["mask"]) for r in once.collect()) == [(1, mask), (2, "XX" + "9" * 24)]
    places = lambda m: sorted(r.mask_pos for r in op.whitelist_mask_hits(lines, days, index, m).collect())
    assert places(masks) == [1, 3, 5, 7] and places(once) == [1]
