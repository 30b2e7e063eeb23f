"""Purchasing feeds: purchase-order mail merge and invoices awaiting approval.

Everything is joins and aggregations: recipients are computed once per
supplier (tokens exploded, de-duplicated ignoring case with partial
aggregation, then gathered per supplier in order) and joined to orders;
archived documents and print jobs are chosen per run tag with ``min`` /
``min_by`` so the choice is repeatable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_TEMPLATE_LANG = "en"
RUN_TAG_PARAMETER = "RUN_TAG"


def eligible_orders(orders: DataFrame, allowed_states: Sequence[str]) -> DataFrame:
    """Orders in an allowed state (compared exactly), with the mail language
    and the attachment file name: language exactly 'pl' gets the Polish name."""
    kept = orders.where(F.col("objstate").isin(*allowed_states))
    # Attachment names: Zamowienie_zakupu_nr_<no>.pdf for Polish, Purchase_Order_<no>.pdf otherwise.
    file_name = F.when(F.col("language_code") == "pl",
                       F.concat(F.lit("Zamowienie_zakupu_nr_"), F.col("order_no"), F.lit(".pdf"))) \
                 .otherwise(F.concat(F.lit("Purchase_Order_"), F.col("order_no"), F.lit(".pdf")))
    return kept.select("order_no", "objstate", "vendor_no", "run_tag", "language_code",
                       F.coalesce(F.lower("language_code"), F.lit(DEFAULT_TEMPLATE_LANG)).alias("template_lang"),
                       file_name.alias("file_name"))


def supplier_addresses(comm_methods: DataFrame, comm_name: str) -> DataFrame:
    """Per supplier, the ordered mail addresses of its contact rows named
    ``comm_name``: values in order, split on ';', ',', and whitespace,
    tokens containing '@', first spelling of each address ignoring case."""
    rows = comm_methods.where((F.col("party_type_db") == "SUPPLIER") & (F.col("name") == comm_name) &
                              F.col("value").isNotNull())
    tokens = rows.select(F.col("identity").alias("vendor_no"), F.col("value"),
                         F.posexplode(F.split(F.trim("value"), r"[;,\s]+")).alias("tpos", "token")) \
                 .where(F.col("token").contains("@"))
    first = tokens.groupBy("vendor_no", F.lower("token").alias("_lower")).agg(
        F.min_by("token", F.struct("value", "tpos")).alias("address"),
        F.min(F.struct("value", "tpos")).alias("_at"))
    return first.groupBy("vendor_no").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_at", "address"))), lambda s: s["address"])
         .alias("addresses"))


def supplier_recipients(orders: DataFrame, comm_methods: DataFrame, comm_name: str, default: str) -> DataFrame:
    """Per order, the supplier's addresses joined with ';', or ``default``."""
    addr = supplier_addresses(comm_methods, comm_name)
    joined = orders.select("order_no", "vendor_no").join(addr, "vendor_no", "left")
    recipients = F.when(F.size(F.coalesce("addresses", F.array().cast("array<string>"))) > 0,
                        F.array_join("addresses", ";")).otherwise(F.lit(default))
    return joined.select("order_no", "vendor_no", recipients.alias("recipients"),
                         F.coalesce(F.size("addresses"), F.lit(0)).alias("addresses_found"))


def _tagged(params: DataFrame, tags: DataFrame) -> DataFrame:
    """Archive results carrying one of the run tags (an IN / EXISTS as a semi join)."""
    p = params.where(F.col("parameter_name") == RUN_TAG_PARAMETER) \
              .select("result_key", F.col("parameter_value").alias("run_tag"))
    return p.join(tags.select("run_tag").distinct(), "run_tag", "left_semi")


def documents_by_tag(archive: DataFrame, params: DataFrame, tags: DataFrame) -> DataFrame:
    """Per run tag, the archived document with the lowest result key whose
    content is not empty; base64 text is decoded. No document, no row."""
    content = F.coalesce(F.col("pdf"), F.try_to_binary(F.col("pdf_base64"), F.lit("base64")))
    docs = archive.select("result_key", content.alias("pdf")).where(F.length("pdf") > 0)
    # the key is chosen first, so that only documents that are sent are moved
    chosen = (_tagged(params, tags).join(docs.select("result_key"), "result_key")
              .groupBy("run_tag").agg(F.min("result_key").alias("result_key")))
    return chosen.join(docs, "result_key").select("run_tag", "result_key", "pdf")


def print_jobs_by_tag(contents: DataFrame, params: DataFrame, tags: DataFrame) -> DataFrame:
    """Per run tag, the lowest print job holding a result with that tag."""
    return (_tagged(params, tags).join(contents, "result_key")
            .groupBy("run_tag").agg(F.min("print_job_id").alias("print_job_id")))


def order_outbox(orders: DataFrame, recipients: DataFrame, documents: DataFrame, templates: DataFrame) -> DataFrame:
    """Mail merge: one message per eligible order that has a document.

    The subject template's '{orderNo}' is replaced by the order number; a
    language without a template falls back to English. Templates are a
    settings table with one row per language.
    """
    t = templates.select(F.lower("lang").alias("template_lang"), "subject", "body")
    fallback = t.select(F.col("template_lang").alias("_fallback_lang"), F.col("subject").alias("_fs"),
                        F.col("body").alias("_fb"))
    # Templates are a settings table (one row per language), so both lookups are broadcast.
    with_t = (orders.withColumn("_fallback_lang", F.lit(DEFAULT_TEMPLATE_LANG))
              .join(F.broadcast(t), "template_lang", "left")
              .join(F.broadcast(fallback), "_fallback_lang", "left"))
    msgs = with_t.join(recipients.select("order_no", "recipients"), "order_no", "left") \
                 .join(documents.select("run_tag", F.col("pdf").alias("attachment")), "run_tag")
    subject = F.replace(F.coalesce("subject", "_fs"), F.lit("{orderNo}"), F.col("order_no"))
    return msgs.select("order_no", "recipients", subject.alias("subject"),
                       F.coalesce("body", "_fb").alias("body"), "file_name", "attachment")


def pending_invoice_approvals(auth: DataFrame, heads: DataFrame, invoices: DataFrame,
                              suppliers: DataFrame) -> DataFrame:
    """Unacknowledged authorisations whose posting head awaits authorisation.

    Joins are on invoice_id alone, so several authorisers (or an id shared
    by companies) give several rows; the supplier name is looked up through
    the invoice's (company, invoice_id). Highest invoice id first.
    """
    a = auth.where(F.col("objstate") == "Unacknowledged").select("company", "invoice_id")
    h = heads.where(F.col("message_id") == "AWAITAUTH").select("invoice_id")
    inv = invoices.select("invoice_id", "invoice_no", "objid", "gross_dom_amount", "invoice_recipient")
    ident = invoices.select("company", "invoice_id", "identity")
    names = suppliers.select(F.col("supplier_id").alias("identity"), F.col("name").alias("provider_name"))
    rows = a.join(h, "invoice_id").join(inv, "invoice_id") \
            .join(ident, ["company", "invoice_id"], "left").join(names, "identity", "left")
    return rows.select("provider_name", "invoice_no", "objid", "gross_dom_amount", "invoice_recipient",
                       "company", "invoice_id").orderBy(F.desc("invoice_id"))


def approval_requests(pending: DataFrame) -> DataFrame:
    """JSON request body per pending approval; the issuer is the invoice recipient."""
    body = F.to_json(F.struct(F.col("provider_name"), F.col("invoice_no").alias("invoice_number"),
                              F.col("objid"), F.col("gross_dom_amount").cast("string").alias("amount"),
                              F.col("invoice_recipient").alias("issuer")))
    return pending.select("company", "invoice_id", "objid", body.alias("request_body"))


def order_dispatch_report(orders: DataFrame, contacts: DataFrame, archive: DataFrame, allowed_states: Sequence[str],
                          comm_name: str) -> DataFrame:
    """Whether the mail of each order can go out: STATE_NOT_ALLOWED, NO_DOCUMENT,
    DEFAULT_ADDRESS (the supplier has none of its own) or READY.

    ``documents`` counts the archived documents of the order's print run whose
    content is base64 text of at least one byte, ``recipients`` the supplier's
    distinct addresses, ignoring case. Contents are tested where they are read.
    """
    content = F.regexp_replace("pdf", r"\s+", "")
    usable = content.rlike(r"^[A-Za-z0-9+/]{2,}={0,2}\z") & (F.length(content) % 4 == 0)
    documents = archive.where((F.col("run_id") != "") & usable).groupBy(F.col("run_id").alias("run_tag")) \
                       .agg(F.count(F.lit(1)).alias("documents"))
    own = contacts.where((F.col("party_type_db") == "SUPPLIER") & (F.col("name") == comm_name) & (F.trim("identity") != ""))
    recipients = (own.select(F.col("identity").alias("vendor_no"), F.explode(F.split("value", r"[;,\x20\t\r\n]+")).alias("address"))
                  .where(F.col("address").contains("@")).groupBy("vendor_no")
                  .agg(F.count_distinct(F.lower("address")).alias("recipients")))
    found = orders.join(documents, "run_tag", "left").join(recipients, "vendor_no", "left").select(
        "order_no", "objstate", F.coalesce("documents", F.lit(0)).alias("documents"),
        F.coalesce("recipients", F.lit(0)).alias("recipients"))
    outcome = (F.when(~F.coalesce(F.col("objstate").isin(*allowed_states), F.lit(False)), F.lit("STATE_NOT_ALLOWED"))
               .when(F.col("documents") == 0, F.lit("NO_DOCUMENT"))
               .when(F.col("recipients") == 0, F.lit("DEFAULT_ADDRESS")).otherwise(F.lit("READY")))
    return found.select("order_no", outcome.alias("outcome"), "documents", "recipients")
