"""Supplier invoices entered more than once, and all findings on a supplier in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlint.operators.components import join_group_values
from ledgerlint.operators.scan import chunked_prefix_sums
from ledgerlint.operators.whitelist import NOT_LISTED
from ledgerlint.session import materialize

LINE = ("company", "proposal_id", "proposal_item_id")


def duplicate_supplier_invoices(invoices: DataFrame, entities: DataFrame) -> DataFrame:
    """Invoices with the same supplier entity, number and amount, in order of entry.

    ``invoices`` has the columns of LINE, identity, proposal_date, invoice_no and
    amount. Numbers compare by their letters and digits alone, ignoring case; an
    invoice without any has no copies. ``position`` 1 is the original. Places are
    counted per day first, so a number that very many invoices share is spread.
    """
    known = entities.where(F.col("party_type") == "SUPPLIER").select(F.col("party_id").alias("identity"), "entity_id")
    number = F.regexp_replace(F.upper("invoice_no"), "[^A-Z0-9]", "")
    entity = F.coalesce("entity_id", F.concat(F.lit("SUPPLIER:"), F.col("identity")))
    rows = invoices.withColumn("number", number).where(F.col("number") != "").join(known, "identity", "left").select(
        *LINE, "identity", "proposal_date", entity.alias("entity_id"), "number",
        F.to_json(F.struct(entity.alias("e"), "number", "amount")).alias("same"))
    rows = materialize(rows)
    copies = materialize(join_group_values(rows, "same", rows.count(), copies=F.count(F.lit(1))).where(F.col("copies") > 1))
    placed = chunked_prefix_sums(copies, ["same"], "proposal_date", ["proposal_date", *LINE], {"position": F.lit(1)})
    return placed.select(*LINE, "identity", "entity_id", "number", "copies", "position")


def supplier_payment_risks(suppliers: DataFrame, validated: DataFrame, party_nips: DataFrame, answers: DataFrame,
                           conflicts: DataFrame, lines: DataFrame, uncheckable: DataFrame, verdicts: DataFrame,
                           duplicates: DataFrame) -> DataFrame:
    """One row per supplier with the outcome of every check.

    Findings of all kinds are stacked and counted in one aggregation, combined
    before its shuffle, so a supplier with very many lines is no burden.
    """
    found = {
        "conflicts": conflicts.where(F.col("party_type_db") == "SUPPLIER"),
        "lines": lines,
        "uncheckable_lines": uncheckable,
        "unlisted_lines": verdicts.where(F.col("account").isNotNull() & (F.col("bialalistaodp") == NOT_LISTED)),
        "duplicate_invoices": duplicates.where(F.col("position") > 1),
    }
    stacked = None
    for kind, rows in found.items():
        tagged = rows.select(F.col("identity").alias("supplier_id"), F.lit(kind).alias("kind"))
        stacked = tagged if stacked is None else stacked.unionByName(tagged)
    counts = stacked.groupBy("supplier_id").agg(*[F.count_if(F.col("kind") == k).alias(k) for k in found])
    tax = validated.where(F.col("party_type") == "SUPPLIER").select(
        F.col("party_id").alias("supplier_id"), F.col("validation_status").alias("tax_status"))
    registry = party_nips.where(F.col("party_type_db") == "SUPPLIER").join(answers, "nip").select(
        F.col("identity").alias("supplier_id"), F.col("status").alias("registry_status"))
    joined = suppliers.select("supplier_id").join(tax, "supplier_id", "left").join(registry, "supplier_id", "left") \
                      .join(counts, "supplier_id", "left")
    return joined.select("supplier_id", "tax_status", "registry_status", *[F.coalesce(k, F.lit(0)).alias(k) for k in found])
