"""Approvals from an external service, carried back into the invoice authorisations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlint.session import materialize
from ledgerlint.sources.store import write_snapshot


def unusable_replies(replies: DataFrame) -> DataFrame:
    """Replies that say nothing for certain, with the ``reason``: without a time or a decision."""
    reason = F.when(F.col("replied_at").isNull(), F.lit("NO_TIME")).when(F.col("accepted").isNull(), F.lit("NO_DECISION"))
    return replies.withColumn("reason", reason).where(F.col("reason").isNotNull())


def accepted_invoices(replies: DataFrame) -> DataFrame:
    """Invoices whose latest usable reply accepts them; at equal times an acceptance counts."""
    usable = replies.where(F.col("replied_at").isNotNull() & F.col("accepted").isNotNull())
    latest = usable.groupBy("invoice_id").agg(F.max(F.struct("replied_at", "accepted")).alias("latest"))
    return latest.where("latest.accepted").select("invoice_id")


def apply_approvals(invoices: DataFrame, authorisations: DataFrame, replies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Close the authorisations of accepted invoices and report what was done.

    ``invoices`` has one row per invoice_id: whether it is ``awaiting`` authorisation
    and its ``recipient``. ``authorisations`` has one row per invoice_id and
    ``authorizer``, with ``open``. Only the recipient's authorisation is closed, and
    only while the invoice awaits it, so a second run on the result applies nothing.

    Returns the changed authorisations, all rows, and per accepted invoice its
    outcome (APPLIED, NOT_AWAITING or UNKNOWN_INVOICE) with the number of
    authorisations still open.
    """
    by_invoice = authorisations.join(invoices.select("invoice_id", "recipient"), "invoice_id").groupBy("invoice_id").agg(
        F.count_if("open").alias("n_open"),
        F.coalesce(F.bool_or(F.col("open") & (F.col("authorizer") == F.col("recipient"))), F.lit(False)).alias("recipient_open"))
    known = invoices.select("invoice_id", F.coalesce("awaiting", F.lit(False)).alias("awaiting"), F.lit(True).alias("known"))
    found = accepted_invoices(replies).join(known, "invoice_id", "left").join(by_invoice, "invoice_id", "left")
    applies = F.coalesce(F.col("awaiting") & F.col("recipient_open"), F.lit(False))
    outcome = (F.when(F.col("known").isNull(), F.lit("UNKNOWN_INVOICE")).when(applies, F.lit("APPLIED"))
               .otherwise(F.lit("NOT_AWAITING")))
    outcomes = materialize(found.select("invoice_id", outcome.alias("outcome"),
                                        (F.coalesce("n_open", F.lit(0)) - applies.cast("bigint")).alias("still_open")))
    closed = (outcomes.where(F.col("outcome") == "APPLIED").join(invoices, "invoice_id")
              .select("invoice_id", F.col("recipient").alias("authorizer"), F.lit(True).alias("closed")))
    changed = authorisations.join(closed, ["invoice_id", "authorizer"], "left").withColumn(
        "open", F.col("open") & F.col("closed").isNull()).select(*authorisations.columns)
    return changed, outcomes


def carry_back_approvals(invoices: DataFrame, authorisations: DataFrame, replies: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply the replies, and write the changed authorisations and the unusable replies as new tables.

    Returns both tables and the outcome per accepted invoice. The given
    authorisations stay as they are, so a run that is broken off can be repeated.
    """
    spark = authorisations.sparkSession
    changed, outcomes = apply_approvals(invoices, authorisations, replies)
    return (write_snapshot(spark, changed, "authorisations"),
            write_snapshot(spark, unusable_replies(replies), "unusable_replies"), outcomes)
