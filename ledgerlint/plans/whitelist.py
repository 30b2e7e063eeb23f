"""Payment whitelist jobs over a folder of business tables."""

from __future__ import annotations

import datetime as dt
import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerlint.operators import whitelist as op
from ledgerlint.session import materialize, work_dir
from ledgerlint.sources.tables import read_table
from ledgerlint.sources.whitelist_store import WhitelistStore

PUBLISH_AS_OF = dt.date(2026, 9, 15)


def published_days(spark: SparkSession, tables_dir: str) -> WhitelistStore:
    """The published days of a folder's documents, brought up to date."""
    source_key = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    store = WhitelistStore(spark, f"{work_dir(spark)}/whitelist_days/{source_key}")
    return store.publish(read_table(spark, tables_dir, "whitelist_docs"))


class _Run:
    """The inputs and shared intermediate results of one check run. Index, rounds
    and masks come from the published days."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.store = published_days(spark, tables_dir)
        items = read_table(spark, tables_dir, "proposal_ledger_item")
        suppliers = read_table(spark, tables_dir, "supplier_info", columns=["supplier_id", "country"])
        self.lines = op.payment_lines(items, suppliers)
        self.days = self.store.read_whitelist()
        self.index = self.store.index()

    @cached_property
    def hashed(self) -> DataFrame:
        """All candidates' digests, computed once and kept: thousands of rounds each."""
        return materialize(op.hashed_candidates(self.lines, self.days))

    def direct(self) -> DataFrame:
        return op.whitelist_direct_hits(self.lines, self.days, self.index, self.hashed)

    def masked(self, masks: DataFrame) -> DataFrame:
        return op.whitelist_mask_hits(self.lines, self.days, self.index, masks, direct=self.direct())

    def verdicts(self) -> DataFrame:
        return op.whitelist_verdicts(self.lines, self.days, self.direct(), self.masked(op.first_places(self.store.masks())))


def read_whitelist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return op.read_whitelist(read_table(spark, tables_dir, "whitelist_docs"))


def whitelist_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return op.whitelist_index(read_table(spark, tables_dir, "whitelist_docs"))


def payment_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    suppliers = read_table(spark, tables_dir, "supplier_info", columns=["supplier_id", "country"])
    return op.payment_lines(read_table(spark, tables_dir, "proposal_ledger_item"), suppliers)


def whitelist_direct_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _Run(spark, tables_dir).direct()


def whitelist_mask_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _Run(spark, tables_dir)
    return run.masked(run.store.masks())


def whitelist_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every Polish supplier payment line stamped listed or not listed."""
    return _Run(spark, tables_dir).verdicts().select(*op.CHECK_COLUMNS)


def whitelist_stamp_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return op.whitelist_stamps(_Run(spark, tables_dir).verdicts())


def whitelist_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _Run(spark, tables_dir)
    return op.whitelist_summary(run.lines, run.verdicts())


def unlisted_supplier_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return op.unlisted_supplier_accounts(_Run(spark, tables_dir).verdicts())


def publish_whitelist(spark: SparkSession, tables_dir: str, as_of: dt.date = PUBLISH_AS_OF) -> DataFrame:
    """The published index of ``as_of``; days are parsed once and reused until their documents change."""
    return published_days(spark, tables_dir).index([as_of])


def uncheckable_payment_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment lines that the check skips or can never confirm, with the reason."""
    suppliers = read_table(spark, tables_dir, "supplier_info", columns=["supplier_id", "country"])
    return op.uncheckable_payment_lines(read_table(spark, tables_dir, "proposal_ledger_item"), suppliers)


def supplier_account_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of snapshot days on which each supplier account was listed or not."""
    run = _Run(spark, tables_dir)
    days = sorted(run.store.days)
    lines = materialize(op.account_days(run.lines, days))
    hashed = materialize(op.hashed_candidates(lines, run.days))
    direct = op.whitelist_direct_hits(lines, run.days, run.index, hashed)
    masked = op.whitelist_mask_hits(lines, run.days, run.index, op.first_places(run.store.masks()), direct=direct)
    return op.account_timeline(lines, direct, masked)
