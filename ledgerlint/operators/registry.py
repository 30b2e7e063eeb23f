"""Company registry sync: fill missing REGON / KRS numbers from registry replies.

Outside calls are represented by landed replies (``registry_responses``)
and an earlier lookup cache. Every step is a set operation: gaps are two
aggregated lookups of the property table joined to identities, the
worklist is a distinct aggregation, the cache split and refresh are
latest-row-per-key aggregations (``max_by``, partial aggregation before the
shuffle), and the backfill is one join on NIP followed by an unpivot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlint.functions.checksums import pl_nip_ok_text
from ledgerlint.operators.changes import apply_changes, load_record

# Report types in the order they are tried for a company.
REPORT_RANK = ("BIR11OsPrawna", "BIR11OsFizycznaDzialalnoscCeidg", "BIR11OsFizycznaDzialalnoscPozostala",
               "BIR11OsFizycznaRolnicza", "BIR11JednLokalnaOsPrawnej", "BIR11JednLokalnaOsFizycznej")
STATUS_RANK = {"FOUND": 0, "NOT_FOUND": 1, "ERROR": 2}
CODES = ("REGON", "KRS")
CACHE_COLUMNS = ("nip", "status", "regon", "krs", "name", "checked_at", "error_message")


def _status_rank(status: Column) -> Column:
    return (F.when(status == "FOUND", F.lit(0)).when(status == "NOT_FOUND", F.lit(1))
            .when(status == "ERROR", F.lit(2)).otherwise(F.lit(3)))


def _blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


def first_usable_report(reports: DataFrame) -> DataFrame:
    """Per REGON, the usable report of lowest rank (latest response among equals)."""
    rank = F.array_position(F.array(*[F.lit(r) for r in REPORT_RANK]), F.col("report_name"))
    ranked = reports.where(F.col("usable")).withColumn("_rank", rank).where(F.col("_rank") > 0)
    best = ranked.groupBy("regon").agg(F.min_by(F.struct("report_name", "response_id", "name", "krs"),
                                                F.struct(F.col("_rank"), -F.col("response_id"))).alias("b"))
    return best.select("regon", "b.report_name", "b.response_id", "b.name", "b.krs")


def enrich_registry(searches: DataFrame, first_reports: DataFrame) -> DataFrame:
    """Newest search result per NIP, blank name and KRS filled from the
    company's first usable report."""
    newest = searches.groupBy("nip").agg(F.max_by(F.struct("status", "regon", "krs", "name", "error_message",
                                                           "requested_at"),
                                                  F.struct("requested_at", "response_id")).alias("s"))
    flat = newest.select("nip", "s.*")
    rep = first_reports.select("regon", F.col("name").alias("_rname"), F.col("krs").alias("_rkrs"))
    joined = flat.join(rep, "regon", "left")
    fill = (F.col("status") == "FOUND") & F.col("regon").isNotNull()
    return joined.select(
        "nip", "status", "regon",
        F.when(fill, F.coalesce("krs", "_rkrs")).otherwise(F.col("krs")).alias("krs"),
        F.when(fill, F.coalesce("name", "_rname")).otherwise(F.col("name")).alias("name"),
        "error_message", F.col("requested_at").alias("checked_at"))


def registry_nip(tax_id: Column) -> Column:
    """Tax ID without spaces and hyphens, upper-cased, leading 'PL' removed."""
    cleaned = F.upper(F.regexp_replace(tax_id, "[ -]", ""))
    return F.nullif(F.regexp_replace(cleaned, "^PL", ""), F.lit(""))


def resolve_party_nips(customers: DataFrame, suppliers: DataFrame) -> DataFrame:
    """(party_type_db, identity, nip) of every customer and supplier."""
    c = customers.select(F.lit("CUSTOMER").alias("party_type_db"), F.col("customer_id").alias("identity"),
                         registry_nip(F.col("association_no")).alias("nip"))
    s = suppliers.select(F.lit("SUPPLIER").alias("party_type_db"), F.col("supplier_id").alias("identity"),
                         registry_nip(F.col("association_no")).alias("nip"))
    return c.unionByName(s)


def registry_gaps(identities: DataFrame, properties: DataFrame, party_nips: DataFrame) -> DataFrame:
    """Identities missing a REGON or KRS (no row, NULL or ''), with existing values and NIP."""
    keys = ["company", "identity", "party_type_db"]
    props = (properties.where(F.col("code").isin(*CODES)).groupBy(*keys).agg(
        F.max(F.when(F.col("code") == "REGON", F.col("value"))).alias("existing_regon"),
        F.max(F.when(F.col("code") == "KRS", F.col("value"))).alias("existing_krs")))
    ids = identities.select(*keys).distinct()
    missing = lambda c: F.col(c).isNull() | (F.col(c) == "")
    gaps = ids.join(props, keys, "left").where(missing("existing_regon") | missing("existing_krs"))
    return gaps.join(party_nips, ["party_type_db", "identity"], "left").select(
        *keys, "existing_regon", "existing_krs", "nip")


def registry_worklist(gaps: DataFrame) -> DataFrame:
    """Distinct checksum-valid NIPs of the gaps, with their gap count, sorted."""
    return (gaps.where(pl_nip_ok_text(F.col("nip")))
            .groupBy("nip").agg(F.count(F.lit(1)).alias("gaps"))
            .orderBy("nip"))


def newest_cache_entries(cache: DataFrame) -> DataFrame:
    """The latest entry per NIP (ties: FOUND, then NOT_FOUND, then ERROR)."""
    return (cache.groupBy("nip")
            .agg(F.max_by(F.struct(*[c for c in CACHE_COLUMNS if c != "nip"]),
                          F.struct(F.col("checked_at"), -_status_rank(F.col("status")))).alias("e"))
            .select("nip", "e.*"))


def split_by_cache(worklist: DataFrame, cache: DataFrame, as_of: dt.datetime, ttl_days: int = 30) -> DataFrame:
    """Label each worklist NIP 'fresh' (cache entry no older than the TTL,
    whatever its status) or 'due'."""
    newest = newest_cache_entries(cache).select("nip", "checked_at", F.col("status").alias("cached_status"))
    limit = F.lit(as_of) - F.make_dt_interval(F.lit(ttl_days))
    joined = worklist.select("nip").join(newest, "nip", "left")
    state = F.when(F.col("checked_at") >= limit, F.lit("fresh")).otherwise(F.lit("due"))
    return joined.select("nip", state.alias("state"), "checked_at", "cached_status")


def new_lookups(split: DataFrame, enriched: DataFrame) -> DataFrame:
    due = split.where(F.col("state") == "due").select("nip")
    return enriched.join(due, "nip", "left_semi")


def refresh_registry_cache(cache: DataFrame, lookups: DataFrame) -> DataFrame:
    """Upsert new lookups; the newest entry per NIP wins (ties: the new
    lookup, then FOUND, NOT_FOUND, ERROR)."""
    both = (cache.select(*CACHE_COLUMNS, F.lit(0).alias("_new"))
            .unionByName(lookups.select(*CACHE_COLUMNS, F.lit(1).alias("_new"))))
    return (both.groupBy("nip")
            .agg(F.max_by(F.struct(*[c for c in CACHE_COLUMNS if c != "nip"]),
                          F.struct(F.col("checked_at"), F.col("_new"), -_status_rank(F.col("status")))).alias("e"))
            .select("nip", "e.status", "e.regon", "e.krs", "e.name", "e.checked_at", "e.error_message"))


def sync_results(split: DataFrame, cache: DataFrame, enriched: DataFrame) -> DataFrame:
    """Result per worklist NIP: the cached entry when fresh, else the new lookup."""
    fresh = split.where(F.col("state") == "fresh").select("nip") \
                 .join(newest_cache_entries(cache), "nip").select("nip", "status", "regon", "krs")
    due = new_lookups(split, enriched).select("nip", "status", "regon", "krs")
    return fresh.unionByName(due)


def newest_answers(cache: DataFrame, enriched: DataFrame) -> DataFrame:
    """Each NIP's registry answer: the latest of its cache entries and its new
    lookup, whatever its age. Among equals the new lookup wins, then FOUND,
    NOT_FOUND, ERROR, then the larger REGON and KRS."""
    columns = ["nip", "status", "regon", "krs", "checked_at"]
    both = cache.select(*columns, F.lit(0).alias("_new")).unionByName(enriched.select(*columns, F.lit(1).alias("_new")))
    order = F.struct("checked_at", "_new", (-_status_rank(F.col("status"))).alias("_rank"), "regon", "krs")
    return both.groupBy("nip").agg(F.max_by(F.struct("status", "regon", "krs"), order).alias("a")).select("nip", "a.*")


def registry_conflicts(identities: DataFrame, properties: DataFrame, party_nips: DataFrame,
                       answers: DataFrame) -> DataFrame:
    """Recorded REGON and KRS numbers that differ from the registry's.

    Numbers compare as trimmed text. Blank ones, and identities without a NIP or
    an answer that was found, are not judged.
    """
    keys = ["company", "identity", "party_type_db"]
    recorded = (properties.where(F.col("code").isin(*CODES) & ~_blank(F.col("value"))).groupBy(*keys, "code")
                .agg(F.trim(F.max("value")).alias("recorded_value")))
    found = answers.where(F.col("status") == "FOUND").select("nip", F.explode(F.array(*[
        F.struct(F.lit(c).alias("code"), F.trim(F.col(c.lower())).alias("value")) for c in CODES])).alias("a")).select(
        "nip", "a.code", F.col("a.value").alias("registry_value")).where(F.col("registry_value") != "")
    known = identities.select(*keys).distinct().join(party_nips.where(F.col("nip").isNotNull()), ["party_type_db", "identity"])
    return (known.join(recorded, keys).join(found, ["nip", "code"])
            .where(F.col("recorded_value") != F.col("registry_value"))
            .select(*keys, "code", "nip", "recorded_value", "registry_value"))


def registry_backfill(gaps: DataFrame, results: DataFrame) -> DataFrame:
    """One insert per gap identity and code where the result is FOUND, the
    existing value is blank and the new value is not. A NIP shared by many
    identities fans out to all of them."""
    found = results.where(F.col("status") == "FOUND").select("nip", "regon", "krs")
    joined = gaps.join(found, "nip")
    pairs = joined.select(
        "company", "identity", F.col("party_type_db").alias("party_type"),
        F.explode(F.array(
            F.struct(F.lit("REGON").alias("code"), F.col("existing_regon").alias("old"), F.col("regon").alias("new")),
            F.struct(F.lit("KRS").alias("code"), F.col("existing_krs").alias("old"), F.col("krs").alias("new")))).alias("p"))
    return (pairs.where(_blank(F.col("p.old")) & ~_blank(F.col("p.new")))
            .select("company", "identity", "party_type", F.col("p.code").alias("code"),
                    F.trim(F.col("p.new")).alias("value")))


def insert_payloads(inserts: DataFrame) -> DataFrame:
    return inserts.select("company", "identity", "party_type", "code", load_record([
        ("COMPANY", F.col("company")), ("IDENTITY", F.col("identity")), ("PARTY_TYPE", F.col("party_type")),
        ("CODE", F.col("code")), ("VALUE", F.col("value"))]).alias("payload"))


def apply_registry_inserts(properties: DataFrame, inserts: DataFrame) -> DataFrame:
    """Property table with the backfill upserted (new rows, or values filled)."""
    ch = inserts.select("company", "identity", F.col("party_type").alias("party_type_db"), "code", "value")
    table, _ = apply_changes(properties.select("company", "identity", "party_type_db", "code", "value"), ch,
                             ["company", "identity", "party_type_db", "code"], ["value"], insert=True)
    return table


def registry_sync_summary(worklist: DataFrame, split: DataFrame, lookups: DataFrame,
                          inserts: DataFrame) -> DataFrame:
    """One-row run report: the inputs are stacked as tagged rows and
    counted in a single aggregation."""
    tags = (worklist.select(F.lit("processed").alias("tag"))
            .unionByName(split.select(F.col("state").alias("tag")))
            .unionByName(lookups.select(F.concat(F.lit("lookup_"), F.col("status")).alias("tag")))
            .unionByName(inserts.select(F.concat(F.lit("insert_"), F.col("code")).alias("tag"))))
    t = F.col("tag")
    return tags.agg(
        F.count_if(t == "processed").alias("processed"),
        F.count_if(t == "fresh").alias("cached"),
        F.count_if(t == "due").alias("due"),
        F.count_if(t.startswith("lookup_")).alias("looked_up"),
        F.count_if(t == "lookup_FOUND").alias("found"),
        F.count_if(t == "lookup_NOT_FOUND").alias("not_found"),
        F.count_if(t == "lookup_ERROR").alias("errors"),
        F.count_if(t == "insert_REGON").alias("regon_written"),
        F.count_if(t == "insert_KRS").alias("krs_written"))
