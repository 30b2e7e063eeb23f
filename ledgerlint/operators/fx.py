"""Central-bank exchange-rate archive: flatten, clean, derive and export.

Replies land as JSON text. Each body is parsed twice in one projection: as
typed structs (exact decimals) and as the raw text of each rate entry, which
tells a JSON number from a quoted one. Everything up to the history is
row-local; the history keeps one reply per table and day with a single
window shuffle on (rate_table, valid_from).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUOTE = "decimal(18,8)"
RATE = "decimal(19,9)"
_TYPED = (f"array<struct<table:string,no:string,effectiveDate:string,tradingDate:string,"
          f"rates:array<struct<currency:string,code:string,mid:{QUOTE},bid:{QUOTE},ask:{QUOTE}>>>>")
_RAW = "array<struct<rates:array<string>>>"

# Currencies quoted per 100 units.
HUNDRED_UNIT_CODES = ("JPY", "HUF", "ISK")


def _parse(docs: DataFrame) -> DataFrame:
    body = F.col("body")
    blank = body.isNull() | ~body.rlike(r"\S")
    typed = F.from_json(body, _TYPED)
    raw = F.from_json(body, _RAW)
    is_array = body.rlike(r"(?s)^\s*\[.*\]\s*\z")
    bad = typed.isNull() | ~is_array | F.exists(typed, lambda t: t.isNull())
    return docs.select("doc_id", "rate_table", "fetched_at",
                       F.when(blank, F.lit("EMPTY_BODY")).when(bad, F.lit("BAD_JSON")).alias("doc_reason"),
                       F.when(~blank & ~bad, F.arrays_zip(typed.alias("t"), raw.alias("r"))).alias("tables"))


def _quote(value: Column, raw_entry: Column, field: str) -> Column:
    """The JSON number of ``field`` when present, unquoted and not negative."""
    quoted = raw_entry.rlike(f'[{{,]"{field}":"')
    return F.when(~quoted & (value >= 0), value)


def read_fx_tables(docs: DataFrame) -> DataFrame:
    """One row per quoted entry of every table object in every usable reply."""
    parsed = _parse(docs).where(F.col("tables").isNotNull())
    tables = parsed.select("doc_id", "rate_table", "fetched_at",
                           F.posexplode("tables").alias("tpos", "tbl"))
    entries = tables.select(
        "doc_id", "rate_table", "fetched_at",
        (F.col("tpos") + 1).cast("int").alias("table_no"),
        F.col("tbl.t.effectiveDate").try_cast("date").alias("valid_from"),
        F.posexplode(F.arrays_zip(F.col("tbl.t.rates").alias("v"), F.col("tbl.r.rates").alias("raw")))
         .alias("epos", "e"))
    return (entries
            .where(F.col("e.v.code").rlike(r"^[A-Z]{3}\z"))
            .select("doc_id", "rate_table", "fetched_at", "valid_from", "table_no",
                    (F.col("epos") + 1).cast("int").alias("entry_no"),
                    F.col("e.v.code").alias("currency_code"),
                    _quote(F.col("e.v.mid"), F.col("e.raw"), "mid").alias("mid"),
                    _quote(F.col("e.v.bid"), F.col("e.raw"), "bid").alias("bid"),
                    _quote(F.col("e.v.ask"), F.col("e.raw"), "ask").alias("ask")))


def fx_rejected_docs(docs: DataFrame) -> DataFrame:
    """Unusable replies (EMPTY_BODY, BAD_JSON) and table objects without rates (NO_RATES)."""
    parsed = _parse(docs)
    whole = parsed.where(F.col("doc_reason").isNotNull()).select(
        "doc_id", "rate_table", F.lit(None).cast("int").alias("table_no"), F.col("doc_reason").alias("reason"))
    tables = parsed.where(F.col("tables").isNotNull()).select(
        "doc_id", "rate_table", F.posexplode("tables").alias("tpos", "tbl"))
    empty = tables.where(F.coalesce(F.size("tbl.t.rates"), F.lit(-1)) <= 0).select(
        "doc_id", "rate_table", (F.col("tpos") + 1).cast("int").alias("table_no"), F.lit("NO_RATES").alias("reason"))
    return whole.unionByName(empty)


def derive_fx_rates(quotes: DataFrame, selected: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Adds ``currency_rate``: mid, else the bid/ask mean with a missing side
    read as 0. ``selected`` maps a table to its kept codes (ignoring case);
    a table not listed, or listed with no codes, keeps all."""
    rate = F.coalesce(F.col("mid").cast(RATE),
                      ((F.coalesce(F.col("bid"), F.lit(0)) + F.coalesce(F.col("ask"), F.lit(0))) / 2).cast(RATE))
    out = quotes.withColumn("currency_rate", rate)
    for table, codes in (selected or {}).items():
        if codes:
            wanted = [c.upper() for c in codes]
            out = out.where((F.col("rate_table") != table) | F.upper(F.col("currency_code")).isin(*wanted))
    return out


def attach_conv_factor(rates: DataFrame, overrides: DataFrame | None = None) -> DataFrame:
    """Unit factor: an override (3-character code, positive integer; the
    last one wins), else 100 for JPY, HUF and ISK, else 1. The rate itself
    is not scaled."""
    default = F.when(F.col("currency_code").isin(*HUNDRED_UNIT_CODES), F.lit(100)).otherwise(F.lit(1))
    if overrides is None:
        return rates.withColumn("conv_factor", default)
    ov = (overrides.withColumn("_code", F.upper(F.trim("code")))
          .withColumn("_factor", F.col("factor").try_cast("int"))
          .where((F.length("_code") == 3) & (F.col("_factor") > 0))
          .groupBy("_code").agg(F.max_by("_factor", "position").alias("_override")))
    # Override lists are settings files: a handful of rows by construction.
    joined = rates.join(F.broadcast(ov), F.upper(F.col("currency_code")) == F.col("_code"), "left")
    return joined.withColumn("conv_factor", F.coalesce(F.col("_override"), default)).drop("_code", "_override")


def fx_rate_history(entries: DataFrame) -> DataFrame:
    """Daily rates per table and currency from the newest reply for each day.

    One window shuffle on (rate_table, valid_from): the newest reply of the
    day is chosen, and a code repeated inside it keeps its last entry.
    """
    day = Window.partitionBy("rate_table", "valid_from")
    dated = entries.where(F.col("valid_from").isNotNull())
    newest = dated.withColumn("_newest", F.max(F.struct("fetched_at", "doc_id")).over(day)) \
                  .where(F.struct("fetched_at", "doc_id") == F.col("_newest"))
    last_entry = Window.partitionBy("rate_table", "valid_from").orderBy(
        "currency_code", F.desc("table_no"), F.desc("entry_no"))
    deduped = newest.withColumn("_prev", F.lag("currency_code").over(last_entry)) \
                    .where(F.col("_prev").isNull() | (F.col("_prev") != F.col("currency_code")))
    return attach_conv_factor(derive_fx_rates(deduped)).select(
        "rate_table", "valid_from", "currency_code", "currency_rate", "conv_factor", "doc_id")


def latest_fx_rates(history: DataFrame, selected: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Rows of each table's newest date, after the per-table currency selection.

    The per-table maximum is a partial aggregate with one row per table, so
    it is broadcast back without a shuffle of the history.
    """
    latest = history.groupBy("rate_table").agg(F.max("valid_from").alias("_latest"))
    kept = history.join(F.broadcast(latest), "rate_table") \
                  .where(F.col("valid_from") == F.col("_latest")).drop("_latest")
    for table, codes in (selected or {}).items():
        if codes:
            kept = kept.where((F.col("rate_table") != table) |
                              F.upper(F.col("currency_code")).isin(*[c.upper() for c in codes]))
    return kept


def fx_rate_revisions(entries: DataFrame) -> DataFrame:
    """Daily rates that different replies state differently."""
    rated = derive_fx_rates(entries.where(F.col("valid_from").isNotNull()))
    return (rated.groupBy("rate_table", "valid_from", "currency_code")
            .agg(F.count_distinct("doc_id").alias("documents"),
                 F.count_distinct("currency_rate").alias("versions"),
                 F.min("currency_rate").alias("min_rate"),
                 F.max("currency_rate").alias("max_rate"))
            .where(F.col("versions") >= 2))


def fx_run_summary(docs: DataFrame, rejected: DataFrame, entries: DataFrame, history: DataFrame) -> DataFrame:
    """Per rate table: replies, rejected replies, empty tables, entries,
    currencies and the latest rate date. Each input is reduced to one row
    per table before the joins."""
    d = docs.groupBy("rate_table").agg(F.count(F.lit(1)).alias("documents"))
    r = rejected.groupBy("rate_table").agg(
        F.count_if(F.col("table_no").isNull()).alias("rejected"),
        F.count_if(F.col("reason") == "NO_RATES").alias("empty_tables"))
    e = entries.groupBy("rate_table").agg(F.count(F.lit(1)).alias("entries"),
                                          F.count_distinct("currency_code").alias("currencies"))
    h = history.groupBy("rate_table").agg(F.max("valid_from").alias("latest_valid_from"))
    out = d.join(r, "rate_table", "left").join(e, "rate_table", "left").join(h, "rate_table", "left")
    return out.select("rate_table", "documents",
                      F.coalesce("rejected", F.lit(0)).alias("rejected"),
                      F.coalesce("empty_tables", F.lit(0)).alias("empty_tables"),
                      F.coalesce("entries", F.lit(0)).alias("entries"),
                      F.coalesce("currencies", F.lit(0)).alias("currencies"),
                      "latest_valid_from")


def fx_daily_rates(history: DataFrame) -> DataFrame:
    """A rate for every calendar day from a currency's first to its table's latest.

    Each published rate fills the days until the currency's next one, so no rate
    comes from a later day. Rates of 0 hold no quote and are passed over. A window
    holds one currency's published days, which the calendar bounds.
    """
    quoted = history.where(F.col("currency_rate") != 0)
    latest = quoted.groupBy("rate_table").agg(F.max("valid_from").alias("_latest"))
    own = Window.partitionBy("rate_table", "currency_code").orderBy("valid_from")
    # one row per rate table
    spans = quoted.withColumn("_next", F.lead("valid_from").over(own)).join(F.broadcast(latest), "rate_table")
    last = F.coalesce(F.date_sub("_next", 1), F.col("_latest"))
    return spans.select("rate_table", "currency_code", F.explode(F.sequence("valid_from", last)).alias("day"),
                        F.col("valid_from").alias("rate_date"), "currency_rate", "conv_factor")


def rates_before(invoices: DataFrame, history: DataFrame, tables: Sequence[str] = ("A", "B")) -> DataFrame:
    """``invoices`` (currency, invoice_date, ...) with the last rate published
    before the invoice date, however old, as ``rate_date`` and ``currency_rate``.

    Of tables with a rate of the same day the first of ``tables`` counts. Every
    rate is laid out over the days for which it is the last, so the search is an
    equi-join on currency and day. After the newest rate nothing changes any more:
    later invoices take the day behind it.
    """
    rank = F.array_position(F.array(*[F.lit(t) for t in tables]), F.col("rate_table"))
    quoted = history.where(F.col("rate_table").isin(*tables) & (F.col("currency_rate") > 0))
    daily = quoted.groupBy(F.col("currency_code").alias("currency"), F.col("valid_from").alias("rate_date")).agg(
        F.min_by("currency_rate", rank).alias("currency_rate"))
    newest = daily.agg(F.max("rate_date")).head()[0]
    end = F.date_add(F.lit(newest).cast("date"), 1)
    own = Window.partitionBy("currency").orderBy("rate_date")
    laid_out = daily.withColumn("_next", F.coalesce(F.lead("rate_date").over(own), end)).select(
        "currency", F.explode(F.sequence(F.date_add("rate_date", 1), F.col("_next"))).alias("_day"), "rate_date", "currency_rate")
    keyed = invoices.withColumn("_day", F.when(F.col("invoice_date") > end, end).otherwise(F.col("invoice_date")))
    return keyed.join(laid_out, ["currency", "_day"], "left").drop("_day")


def invoice_rate_audit(invoices: DataFrame, history: DataFrame) -> DataFrame:
    """What each foreign-currency invoice should have been booked at.

    ``invoices`` has invoice_id, currency, invoice_date, amount and
    booked_amount in the smallest units. ``difference`` is booked less expected.
    """
    expected = F.round(F.col("amount").cast("decimal(18,0)") * F.col("currency_rate"), 0).cast("long")
    return rates_before(invoices, history).withColumn("expected_dom_amount", expected).select(
        "invoice_id", "currency", "rate_date", "currency_rate", "expected_dom_amount",
        (F.col("booked_amount") - F.col("expected_dom_amount")).alias("difference"))
