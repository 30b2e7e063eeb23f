"""Payment whitelist check against the tax office's hashed daily list.

Plan shape: the daily documents are parsed once into an index of digests
(``whitelist_index``) and an ordered mask list (``read_whitelist``). Payment
lines are reduced to distinct (date, NIP, account) candidates before any
hashing; only candidates without a direct hit are expanded over masks, and
mask matching is an equi-join on (day, wildcard shape, bank code), never a
cross product. Verdicts join back to the lines by candidate key; a hot
supplier's key is split by AQE's skew-join handling.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlint.functions.text import strip
from ledgerlint.functions.hashing import iterated_sha512
from ledgerlint.operators.changes import load_record

_DOC = ("struct<naglowek:struct<liczbaTransformacji:string>,"
        "skrotyPodatnikowCzynnych:array<string>,skrotyPodatnikowZwolnionych:array<string>,"
        "maski:array<string>,maskiRachunkowWirtualnych:array<string>,maskiRachunkiWirtualne:array<string>>")
# Keys holding virtual-account masks, in the order they are read.
MASK_KEYS = ("maski", "maskiRachunkowWirtualnych", "maskiRachunkiWirtualne")
LISTED = "FIGURUJE"
NOT_LISTED = "NIE FIGURUJE"
# Positions (1-based) of the bank code inside a 26-digit account.
BANK_FROM, BANK_TO = 3, 10


def _parsed(docs: DataFrame) -> DataFrame:
    return docs.select("snapshot_date", "file_no", F.from_json("body", _DOC).alias("doc"))


def whitelist_index(docs: DataFrame) -> DataFrame:
    """Distinct (snapshot_date, hash) of active and exempt taxpayers; case kept."""
    p = _parsed(docs).where(F.col("doc").isNotNull())
    hashes = p.select("snapshot_date", F.explode(F.concat(
        F.coalesce(F.col("doc.skrotyPodatnikowCzynnych"), F.array().cast("array<string>")),
        F.coalesce(F.col("doc.skrotyPodatnikowZwolnionych"), F.array().cast("array<string>")))).alias("h"))
    return (hashes.select("snapshot_date", strip(F.col("h")).alias("hash"))
            .where(F.col("hash").isNotNull() & (F.col("hash") != ""))
            .distinct())


def whitelist_masks(docs: DataFrame) -> DataFrame:
    """Valid masks per day with their 1-based position in file order.

    A valid mask, once trimmed, is 26 characters of digits, 'X' and 'Y'.
    """
    p = _parsed(docs).where(F.col("doc").isNotNull())
    lists = F.concat(*[F.coalesce(F.col(f"doc.{k}"), F.array().cast("array<string>")) for k in MASK_KEYS])
    masks = p.select("snapshot_date", "file_no", F.posexplode(lists).alias("pos", "raw")) \
             .select("snapshot_date", "file_no", "pos", strip(F.col("raw")).alias("mask")) \
             .where(F.col("mask").rlike(r"^[0-9XY]{26}\z"))
    order = Window.partitionBy("snapshot_date").orderBy("file_no", "pos")
    return masks.select("snapshot_date", F.row_number().over(order).cast("int").alias("mask_pos"), "mask")


def read_whitelist(docs: DataFrame) -> DataFrame:
    """Per day: documents, iteration count (of the lowest file_no) and ordered valid masks."""
    p = _parsed(docs)
    rounds_text = strip(F.col("doc.naglowek.liczbaTransformacji"))
    rounds = F.when(rounds_text.rlike(r"^[+-]?[0-9]+\z"), rounds_text.try_cast("int"))
    days = p.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).cast("int").alias("documents"),
        F.min_by(rounds, F.col("file_no")).alias("_rounds"))
    days = days.withColumn("rounds", F.when(F.col("_rounds") > 0, F.col("_rounds")).otherwise(F.lit(1))).drop("_rounds")
    masks = whitelist_masks(docs).groupBy("snapshot_date").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("mask_pos", "mask"))), lambda s: s["mask"]).alias("masks"))
    return days.join(masks, "snapshot_date", "left").select(
        "snapshot_date", "documents", "rounds",
        F.coalesce(F.col("masks"), F.array().cast("array<string>")).alias("masks"))


def payment_lines(items: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Lines of suppliers whose country is exactly 'POLAND', with digit-only
    NIP and 26-digit account (else NULL); lines without a NIP are skipped."""
    polish = suppliers.where(F.col("country") == "POLAND").select(F.col("supplier_id").alias("identity"))
    lines = items.join(polish, "identity", "left_semi")
    nip = F.nullif(F.regexp_replace(F.col("tax_id_number"), r"[^0-9]", ""), F.lit(""))
    acc_digits = F.regexp_replace(F.col("address_id"), r"[^0-9]", "")
    account = F.when(F.length(acc_digits) == 26, acc_digits)
    return lines.select("company", "proposal_id", "proposal_item_id", "identity", "objid", "objversion",
                        "proposal_date", nip.alias("nip"), account.alias("account"),
                        nip.isNull().alias("skipped"))


def _day_rounds(days: DataFrame) -> DataFrame:
    return days.select(F.col("snapshot_date"), F.col("rounds"))


def _candidates(lines: DataFrame, days: DataFrame) -> DataFrame:
    """Distinct (date, nip, account) with the day's rounds (1 without documents)."""
    cand = (lines.where(~F.col("skipped") & F.col("account").isNotNull())
            .select(F.col("proposal_date").alias("snapshot_date"), "nip", "account").distinct())
    return cand.join(_day_rounds(days), "snapshot_date", "left") \
               .withColumn("rounds", F.coalesce("rounds", F.lit(1)))


def _yyyymmdd(date: Column) -> Column:
    return F.date_format(date, "yyyyMMdd")


def hashed_candidates(lines: DataFrame, days: DataFrame) -> DataFrame:
    """Candidates with ``hash``, the iterated digest of date + NIP + account."""
    return _candidates(lines, days).withColumn("hash", iterated_sha512(
        F.concat(_yyyymmdd(F.col("snapshot_date")), F.col("nip"), F.col("account")), F.col("rounds")))


def whitelist_direct_hits(lines: DataFrame, days: DataFrame, index: DataFrame,
                          hashed: DataFrame | None = None) -> DataFrame:
    """Candidates whose digest is listed that day. ``hashed`` passes digests
    that have been computed already."""
    hashed = hashed_candidates(lines, days) if hashed is None else hashed
    return hashed.join(index, ["snapshot_date", "hash"], "left_semi").select("snapshot_date", "nip", "account", "hash")


def _shape(chars: Column) -> Column:
    """Wildcard shape of bank-code characters: 'D' for a digit, '_' otherwise."""
    return F.regexp_replace(F.regexp_replace(chars, "[0-9]", "D"), "[^D]", "_")


def _keyed(code: Column, shape: Column) -> Column:
    """Bank code with the positions that are wildcards in ``shape`` blanked."""
    return F.array_join(F.zip_with(F.split(code, ""), F.split(shape, ""),
                                   lambda c, s: F.when(s == "D", c).otherwise(F.lit("_"))), "")


def first_places(masks: DataFrame) -> DataFrame:
    """Each mask of a day once, at its first place: enough to tell whether an account is listed."""
    return masks.groupBy("snapshot_date", "mask").agg(F.min("mask_pos").alias("mask_pos"))


def whitelist_mask_hits(lines: DataFrame, days: DataFrame, index: DataFrame, masks: DataFrame,
                        direct: DataFrame | None = None) -> DataFrame:
    """Direct misses expanded over the day's applicable masks; listed ones kept.

    A mask applies when each digit it has at account positions 3-10 equals
    the account's digit there. 'Y' copies the account digit, 'X' and digits
    stay. Each distinct masked input is hashed once. The documents of a day repeat
    their masks: a mask is tried once, and a hit then counts at all its places.
    """
    direct = whitelist_direct_hits(lines, days, index) if direct is None else direct
    misses = _candidates(lines, days).join(direct.select("snapshot_date", "nip", "account"),
                                           ["snapshot_date", "nip", "account"], "left_anti")
    bank = F.substring("mask", BANK_FROM, BANK_TO - BANK_FROM + 1)
    m = masks.select("snapshot_date", "mask").distinct().withColumn("shape", _shape(bank)) \
             .withColumn("key", _keyed(F.substring("mask", BANK_FROM, BANK_TO - BANK_FROM + 1), F.col("shape")))
    # Each day has at most 2^8 shapes, so this expands a candidate by a bounded factor.
    shapes = m.select("snapshot_date", "shape").distinct()
    keyed = misses.join(shapes, "snapshot_date") \
                  .withColumn("key", _keyed(F.substring("account", BANK_FROM, BANK_TO - BANK_FROM + 1), F.col("shape")))
    pairs = keyed.join(m, ["snapshot_date", "shape", "key"]).select(
        "snapshot_date", "nip", "account", "rounds", "mask",
        F.array_join(F.zip_with(F.split("mask", ""), F.split("account", ""),
                                lambda mc, ac: F.when(mc == "Y", ac).otherwise(mc)), "").alias("masked_account"))
    inputs = pairs.select("snapshot_date", "nip", "masked_account", "rounds").distinct()
    hashed = inputs.withColumn("hash", iterated_sha512(
        F.concat(_yyyymmdd(F.col("snapshot_date")), F.col("nip"), F.col("masked_account")), F.col("rounds")))
    listed = hashed.join(index, ["snapshot_date", "hash"], "left_semi").drop("rounds")
    hits = pairs.join(listed, ["snapshot_date", "nip", "masked_account"])
    return hits.join(masks, ["snapshot_date", "mask"]).select(
        "snapshot_date", "nip", "account", "mask_pos", "mask", "masked_account", "hash")


def whitelist_verdicts(lines: DataFrame, days: DataFrame, direct: DataFrame, masked: DataFrame) -> DataFrame:
    """One verdict per checked line: direct hit, else the first mask hit in
    file order, else a miss stamped with the digest of date + NIP."""
    first_mask = masked.groupBy("snapshot_date", "nip", "account").agg(
        F.min_by("hash", "mask_pos").alias("mask_hash"))
    hits = (direct.select("snapshot_date", "nip", "account", F.col("hash").alias("direct_hash"))
            .join(first_mask, ["snapshot_date", "nip", "account"], "full_outer"))
    checked = lines.where(~F.col("skipped"))
    keyed = checked.withColumn("snapshot_date", F.col("proposal_date"))
    joined = keyed.join(hits, (keyed.snapshot_date == hits.snapshot_date) & (keyed.nip == hits.nip) &
                        (keyed.account == hits.account), "left") \
                  .drop(hits.snapshot_date).drop(hits.nip).drop(hits.account)
    matched_by = F.when(F.col("direct_hash").isNotNull(), F.lit("direct")) \
                  .when(F.col("mask_hash").isNotNull(), F.lit("mask"))
    misses = joined.where(matched_by.isNull()).select("snapshot_date", "nip").distinct() \
                   .join(_day_rounds(days), "snapshot_date", "left")
    miss_hash = misses.withColumn("miss_hash", iterated_sha512(
        F.concat(_yyyymmdd(F.col("snapshot_date")), F.col("nip")), F.col("rounds"))).drop("rounds")
    out = joined.join(miss_hash, ["snapshot_date", "nip"], "left")
    hash_col = F.coalesce("direct_hash", "mask_hash", F.when(matched_by.isNull(), F.col("miss_hash")))
    return out.select(
        "company", "proposal_id", "proposal_item_id", "identity", "proposal_date", "objid", "objversion",
        "nip", "account", matched_by.alias("matched_by"), hash_col.alias("hash"),
        F.concat(F.date_format("proposal_date", "yyyy-MM-dd"), F.lit("|"), hash_col).alias("bialalistadata"),
        F.when(matched_by.isNotNull(), F.lit(LISTED)).otherwise(F.lit(NOT_LISTED)).alias("bialalistaodp"))


CHECK_COLUMNS = ("company", "proposal_id", "proposal_item_id", "objid", "objversion", "nip", "account",
                 "matched_by", "hash", "bialalistadata", "bialalistaodp")


def whitelist_stamps(verdicts: DataFrame) -> DataFrame:
    """Audit change set per line as an ERP load record."""
    return verdicts.select("objid", "objversion", load_record([
        ("CF$_BIALALISTADATA", F.col("bialalistadata")),
        ("CF$_BIALALISTAODP", F.col("bialalistaodp"))]).alias("payload"))


def whitelist_summary(lines: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Per proposal: lines, skipped, listed and not listed. The skipped lines
    and the verdicts are stacked, so one aggregation suffices (no join)."""
    skipped = lines.where(F.col("skipped")).select("company", "proposal_id", F.lit(None).cast("string").alias("odp"))
    checked = verdicts.select("company", "proposal_id", F.col("bialalistaodp").alias("odp"))
    return skipped.unionByName(checked).groupBy("company", "proposal_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("odp").isNull()).alias("skipped"),
        F.count_if(F.col("odp") == LISTED).alias("listed"),
        F.count_if(F.col("odp") == NOT_LISTED).alias("not_listed"))


def unlisted_supplier_accounts(verdicts: DataFrame) -> DataFrame:
    """Supplier accounts found not listed: lines, proposals and date range."""
    return (verdicts.where(F.col("bialalistaodp") == NOT_LISTED)
            .groupBy("identity", "nip", "account")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("company", "proposal_id").alias("proposals"),
                 F.min("proposal_date").alias("first_date"),
                 F.max("proposal_date").alias("last_date")))


def uncheckable_payment_lines(items: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Lines the check skips or can never confirm: UNKNOWN_SUPPLIER (no such
    supplier), NO_NIP or NO_ACCOUNT (a Polish supplier's line without a usable one)."""
    keys = ["company", "proposal_id", "proposal_item_id", "objid", "identity"]
    unknown = items.join(suppliers.select(F.col("supplier_id").alias("identity")), "identity", "left_anti") \
                   .select(*keys, F.lit("UNKNOWN_SUPPLIER").alias("reason"))
    reason = F.when(F.col("skipped"), F.lit("NO_NIP")).when(F.col("account").isNull(), F.lit("NO_ACCOUNT"))
    polish = payment_lines(items, suppliers).select(*keys, reason.alias("reason")).where(F.col("reason").isNotNull())
    return unknown.unionByName(polish)


def account_days(lines: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """Each distinct checkable (nip, account) once for every snapshot day, in the
    form of payment lines. ``days`` is the calendar of the archive."""
    accounts = lines.where(~F.col("skipped") & F.col("account").isNotNull()).select("nip", "account").distinct()
    calendar = F.array(*[F.lit(d) for d in days]).cast("array<date>")
    return accounts.select("nip", "account", F.explode(calendar).alias("proposal_date"), F.lit(False).alias("skipped"))


def account_timeline(lines: DataFrame, direct: DataFrame, masked: DataFrame) -> DataFrame:
    """Maximal runs of snapshot days on which an account has the same result.

    ``lines`` come from ``account_days``. A window holds one account's days, so
    its size is that of the calendar, however many payments an account has.
    """
    keys = ["snapshot_date", "nip", "account"]
    hits = direct.select(*keys).unionByName(masked.select(*keys)).distinct().withColumn("listed", F.lit(True))
    results = lines.select(F.col("proposal_date").alias("snapshot_date"), "nip", "account").join(hits, keys, "left") \
                   .withColumn("listed", F.coalesce("listed", F.lit(False)))
    by_day = Window.partitionBy("nip", "account").orderBy("snapshot_date")
    turned = F.coalesce(F.col("listed") != F.lag("listed").over(by_day), F.lit(True)).cast("int")
    runs = results.withColumn("turned", turned).withColumn("run", F.sum("turned").over(by_day))
    return runs.groupBy("nip", "account", "run").agg(
        F.min("snapshot_date").alias("first_day"), F.max("snapshot_date").alias("last_day"),
        F.first("listed").alias("listed"), F.count(F.lit(1)).alias("days")).drop("run")
