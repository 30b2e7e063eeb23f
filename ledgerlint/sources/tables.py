"""Scans of the business tables into declared schemas.

``read_table`` reads one Parquet table, selects the declared columns (column
pruning reaches the scan), resolves alternative column names, optionally
turns empty strings into NULL (the ERP database does so on write) and drops
repeated deliveries of the same key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "customer_info": _schema(("customer_id", S), ("name", S), ("association_no", S),
                             ("country", S), ("country_db", S)),
    "supplier_info": _schema(("supplier_id", S), ("name", S), ("association_no", S),
                             ("country", S), ("country_db", S)),
    "identity_invoice_info": _schema(("company", S), ("identity", S), ("party_type", S),
                                     ("party_type_db", S)),
    "party_type_id_property": _schema(("company", S), ("identity", S), ("party_type_db", S),
                                      ("code", S), ("value", S)),
    "registry_responses": _schema(("response_id", L), ("method", S), ("nip", S), ("regon", S),
                                  ("report_name", S), ("requested_at", TS), ("body", S),
                                  ("transport_error", S)),
    "registry_cache": _schema(("nip", S), ("status", S), ("regon", S), ("krs", S), ("name", S),
                              ("error_message", S), ("checked_at", TS)),
    "proposal_ledger_item": _schema(("company", S), ("proposal_id", L), ("proposal_item_id", L),
                                    ("identity", S), ("address_id", S), ("tax_id_number", S),
                                    ("objid", S), ("objversion", S), ("proposal_date", D)),
    "whitelist_docs": _schema(("snapshot_date", D), ("file_no", I), ("body", S)),
    "fx_docs": _schema(("doc_id", L), ("rate_table", S), ("fetched_at", TS), ("body", S)),
    "watcher_files": _schema(("fleet", S), ("file_name", S), ("line_no", I), ("line", S)),
    "sensor_responses": _schema(("reading_id", L), ("fleet", S), ("object_id", S), ("name", S),
                                ("polled_at", TS), ("landed_at", TS), ("status_code", I),
                                ("body", S)),
    "sales_part": _schema(("contract", S), ("catalog_no", S), ("catalog_desc", S), ("objid", S),
                          ("objversion", S)),
    "purchase_order": _schema(("order_no", S), ("objstate", S), ("language_code", S), ("vendor_no", S),
                              ("run_tag", S)),
    "comm_method": _schema(("comm_id", L), ("party_type_db", S), ("identity", S), ("name", S), ("value", S)),
    "pdf_archive": _schema(("result_key", L), ("pdf", S), ("run_id", S), ("order_no", S), ("layout", S),
                           ("print_job_id", L)),
    "custom_definitions": _schema(
        ("definition_id", L), ("source", S), ("lu", S), ("lu_type", S), ("attribute_name", S), ("prompt", S),
        ("used_db", S), ("published_db", S), ("note", S), ("po_id", S), ("package_name", S), ("rowkey", S),
        ("client_value", S), ("seq_no", L), ("menu_id", L), ("window", S), ("language_code", S), ("title", S),
        ("event_lu_name", S), ("event_id", S), ("event_enable", S), ("event_description", S), ("event_type_db", S),
        ("event_action_type", S), ("action_enable", S), ("description", S), ("quick_report_id", L),
        ("category_description", S), ("comments", S), ("objkey", S), ("name", S), ("info", S),
        ("application_object", S), ("type", S), ("approved", S), ("published", S)),
}

# Tables that may deliver a record twice, with the key of such copies.
COPY_KEYS: dict[str, tuple[str, ...]] = {
    "sensor_responses": ("reading_id",),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType,
            aliases: Mapping[str, Sequence[str]] | None = None,
            blank_as_null: bool | Sequence[str] = False) -> DataFrame:
    """Project ``df`` onto ``schema``.

    For each declared column the first candidate name present in ``df``
    wins (the declared name, then its aliases, compared ignoring case); no
    candidate present is an error. ``blank_as_null`` turns '' into NULL for
    all string columns (True) or the listed ones.
    """
    present = {c.lower(): c for c in df.columns}
    cols: list[Column] = []
    for field in schema.fields:
        candidates = [field.name, *((aliases or {}).get(field.name, ()))]
        source = next((present[c.lower()] for c in candidates if c.lower() in present), None)
        if source is None:
            raise ValueError(f"none of {candidates} found among columns {df.columns}")
        col = F.col(source).cast(field.dataType)
        blank = (blank_as_null is True or
                 (not isinstance(blank_as_null, bool) and field.name in blank_as_null))
        if blank and isinstance(field.dataType, T.StringType):
            col = F.nullif(col, F.lit(""))
        cols.append(col.alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: Sequence[str] | None = None,
               blank_as_null: bool | Sequence[str] = False,
               drop_copies: bool = True,
               aliases: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Scan table ``name`` of ``tables_dir`` into its declared schema.

    ``columns`` prunes the projection (and so the Parquet read schema).
    ``drop_copies`` keeps one row of each repeated delivery of a key.
    """
    schema = SCHEMAS[name]
    df = conform(spark.read.parquet(table_path(tables_dir, name)), schema, aliases, blank_as_null)
    if drop_copies and name in COPY_KEYS:
        df = df.dropDuplicates(list(COPY_KEYS[name]))
    if columns is not None:
        df = df.select(*columns)
    return df
