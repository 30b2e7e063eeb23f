"""Published whitelist days: reuse, replacement in one step, and the account timeline built on them."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlint.operators import whitelist as op
from ledgerlint.plans import whitelist as plans
from ledgerlint.sources.whitelist_store import WhitelistStore, compare_publications
from tests.test_whitelist import h

DOCS = "snapshot_date date, file_no int, body string"


def day(n: int) -> dt.date:
    return dt.date(2026, 9, n)


def body(*digests: str, rounds: int = 1, masks=()) -> str:
    return json.dumps({"naglowek": {"liczbaTransformacji": rounds}, "skrotyPodatnikowCzynnych": list(digests), "maski": list(masks)})


def files(folder: str) -> dict[str, int]:
    return {os.path.join(base, f): os.stat(os.path.join(base, f)).st_mtime_ns for base, _, names in os.walk(folder) for f in names}


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_only_changed_days_are_rewritten(spark):
    path = tempfile.mkdtemp(prefix="whitelist-") + "/store"
    docs = [(day(1), 1, body("a", "b")), (day(1), 2, body("b", "c")), (day(2), 1, body("a", masks=["X" * 26])), (day(3), 1, "broken")]
    first = WhitelistStore(spark, path).publish(spark.createDataFrame(docs, DOCS))
    assert rows(first.index()) == [(day(1), "a"), (day(1), "b"), (day(1), "c"), (day(2), "a")]
    assert rows(first.index([day(3)])) == [] and rows(first.masks()) == [(day(2), 1, "X" * 26)]
    stored = files(path)

    # the same documents again, in another order and with a repeated row: nothing is written
    again = WhitelistStore(spark, path).publish(spark.createDataFrame([*docs[::-1], docs[0]], DOCS))
    assert again.commit == first.commit == 1 and files(path) == stored

    later = [docs[0], (day(1), 2, body("d")), *docs[2:], (day(4), 1, body("e", rounds=7))]
    second = again.publish(spark.createDataFrame(later, DOCS))
    assert {f: t for f, t in files(path).items() if f in stored} == stored
    assert second.days[day(2)] == first.days[day(2)] and second.days[day(1)].run != first.days[day(1)].run
    assert rows(second.index([day(1)])) == [(day(1), "a"), (day(1), "b"), (day(1), "d")]
    assert {r.snapshot_date: r.rounds for r in second.read_whitelist().collect()} == {day(1): 1, day(2): 1, day(3): 1, day(4): 7}
    assert rows(compare_publications(first, second)) == [
        (day(1), "REPLACED", 3, 1, 1), (day(2), "KEPT", 1, 0, 0), (day(3), "KEPT", 0, 0, 0), (day(4), "NEW", 1, 1, 0)]
    # whoever reads the first commit still sees its days
    assert rows(WhitelistStore(spark, path, commit=1).index()) == rows(first.index())


def test_a_publication_without_its_commit_stays_invisible(spark):
    path = tempfile.mkdtemp(prefix="whitelist-") + "/store"
    store = WhitelistStore(spark, path).publish(spark.createDataFrame([(day(1), 1, body("a"))], DOCS))
    # what a run leaves behind that was lost while it wrote
    os.makedirs(f"{path}/run-0/index/day=2026-09-01")
    os.makedirs(f"{path}/commits/commit=2")
    assert WhitelistStore(spark, path).commit == store.commit


def test_uncheckable_lines_complete_the_check(spark, sf_mid):
    items = spark.read.parquet(f"{sf_mid}/proposal_ledger_item.parquet")
    known = {r.supplier_id for r in spark.read.parquet(f"{sf_mid}/supplier_info.parquet").collect()}
    found = plans.uncheckable_payment_lines(spark, sf_mid).collect()
    reasons = {(r.company, r.proposal_id, r.proposal_item_id): r.reason for r in found}
    assert len(reasons) == len(found)
    want = {(r.company, r.proposal_id, r.proposal_item_id): "UNKNOWN_SUPPLIER" for r in items.collect() if r.identity not in known}
    for r in plans.payment_lines(spark, sf_mid).collect():
        if r.nip is None or r.account is None:
            want[(r.company, r.proposal_id, r.proposal_item_id)] = "NO_NIP" if r.nip is None else "NO_ACCOUNT"
    assert reasons == want and set(want.values()) == {"UNKNOWN_SUPPLIER", "NO_NIP", "NO_ACCOUNT"}


def test_timeline_of_made_up_accounts(spark):
    one, two = "1" * 26, "22" + "34567890" + "5" * 16
    mask = "XX34567890" + "Y" * 16
    days = {1: [one], 2: [one], 4: [], 5: [one, "XX34567890" + "5" * 16], 6: ["XX34567890" + "5" * 16]}
    docs = [(day(d), 1, body(*[h(f"202609{d:02d}77{a}", 3) for a in own], rounds=3, masks=[mask])) for d, own in days.items()]
    store = WhitelistStore(spark, tempfile.mkdtemp(prefix="whitelist-") + "/store").publish(spark.createDataFrame(docs, DOCS))
    lines = spark.createDataFrame([("77", one, False), ("77", one, False), ("77", two, False), ("77", None, False), (None, one, True)],
                                  "nip string, account string, skipped boolean")
    asked = op.account_days(lines, sorted(store.days))
    direct = op.whitelist_direct_hits(asked, store.read_whitelist(), store.index())
    masked = op.whitelist_mask_hits(asked, store.read_whitelist(), store.index(), store.masks(), direct=direct)
    got = {(r.account, r.first_day.day, r.last_day.day, r.listed, r.days) for r in op.account_timeline(asked, direct, masked).collect()}
    assert got == {(one, 1, 2, True, 2), (one, 4, 4, False, 1), (one, 5, 5, True, 1), (one, 6, 6, False, 1),
                   (two, 1, 4, False, 3), (two, 5, 6, True, 2)}


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_timeline_agrees_with_the_check(spark, request, which):
    tables = request.getfixturevalue(which)
    spans = plans.supplier_account_timeline(spark, tables)
    days = spark.read.parquet(f"{tables}/whitelist_docs.parquet").select("snapshot_date").distinct().count()
    rows_ = spans.collect()
    per_account: dict = {}
    for r in sorted(rows_, key=lambda r: (r.nip, r.account, r.first_day)):
        per_account.setdefault((r.nip, r.account), []).append(r)
    assert all(sum(r.days for r in own) == days for own in per_account.values())
    assert all(a.listed != b.listed and a.last_day < b.first_day for own in per_account.values() for a, b in zip(own, own[1:]))
    checked = plans.whitelist_check(spark, tables).where(F.col("account").isNotNull()).select(
        "nip", "account", F.to_date(F.substring("bialalistadata", 1, 10)).alias("d"), (F.col("bialalistaodp") == "FIGURUJE").alias("hit"))
    for r in checked.distinct().collect():
        span = [s for s in per_account[(r.nip, r.account)] if s.first_day <= r.d <= s.last_day]
        assert not span or span[0].listed == r.hit
