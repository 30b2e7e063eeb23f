"""Dispatch report of purchase orders and gaps of the artifact list, against plain Python."""

from __future__ import annotations

import base64
import re

import pandas as pd
import pytest

from ledgerlint.plans import artifacts, purchasing


def is_pdf(text) -> bool:
    try:
        return isinstance(text, str) and len(base64.b64decode(re.sub(r"\s", "", text), validate=True)) > 0
    except ValueError:
        return False


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_dispatch_report_matches_a_plain_count(spark, request, which):
    tables = request.getfixturevalue(which)
    read = lambda name: pd.read_parquet(f"{tables}/{name}.parquet").astype(object).where(lambda d: d.notna(), None)
    documents, addresses = {}, {}
    for r in read("pdf_archive").itertuples():
        if r.run_id and is_pdf(r.pdf):
            documents[r.run_id] = documents.get(r.run_id, 0) + 1
    for r in read("comm_method").itertuples():
        if r.party_type_db == "SUPPLIER" and r.name == "ORDERS" and r.value:
            found = {a.lower() for a in re.split(r"[;, \t\r\n]", r.value) if "@" in a}
            addresses.setdefault(r.identity, set()).update(found)
    want = set()
    for r in read("purchase_order").itertuples():
        n, m = documents.get(r.run_tag, 0), len(addresses.get(r.vendor_no, ())) if (r.vendor_no or "").strip() else 0
        outcome = ("STATE_NOT_ALLOWED" if r.objstate not in ("Confirmed", "Released") else "NO_DOCUMENT" if not n
                   else "DEFAULT_ADDRESS" if not m else "READY")
        want.add((r.order_no, outcome, n, m))
    got = purchasing.order_dispatch_report(spark, tables).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert which == "odd_dir" or {w[1] for w in want} == {"STATE_NOT_ALLOWED", "NO_DOCUMENT", "DEFAULT_ADDRESS", "READY"}


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_list_gaps_match_a_set_difference(spark, request, which):
    tables = request.getfixturevalue(which)
    rows = [{k: None if v == "" else v for k, v in r.asDict().items()} for r in spark.read.parquet(f"{tables}/custom_definitions.parquet").collect()]
    of = lambda source: [r for r in rows if r["source"] == source]
    text = lambda v: None if v is None else str(v)
    defined = {("CUSTOM_LU", r["lu"], r["package_name"]) for r in of("custom_lus")}
    for lu_type, kind, holder in (("CUSTOM_FIELD", "CUSTOM_FIELD", "custom_fields_tab"), ("CUSTOM_LU", "CUSTOM_LU_ATTRIBUTE", "custom_lus"),
                                  ("INFO_CARD", "INFORMATION_CARD", "custom_info_cards_tab")):
        units = {(r["lu"], r["lu_type"]) for r in of(holder)}
        defined |= {(kind, r["lu"], r["attribute_name"]) for r in of("custom_field_attributes")
                    if r["lu_type"] == lu_type and (r["lu"], lu_type) in units}
    defined |= {("CUSTOM_ENUMERATION", r["lu"], r["lu"]) for r in of("custom_enumerations")}
    defined |= {("CUSTOM_MENU", r["window"], text(r["menu_id"])) for r in of("custom_menu")}
    events = {(r["event_lu_name"], r["event_id"]) for r in of("custom_event") if r["event_type_db"] == "CUSTOM"}
    actions = {(r["event_lu_name"], r["event_id"]) for r in of("custom_event_action")}
    defined |= {("CUSTOM_EVENT", *e) for e in events} | {("CUSTOM_EVENT_ACTION", *e) for e in events & actions}
    defined |= {("QUICK_REPORT", r["category_description"], text(r["quick_report_id"])) for r in of("quick_report")}
    listed = {(r["type"], r["application_object"], r["name"]) for r in of("custom_objects_all")}
    want = {(*a, "DEFINITIONS") for a in defined - listed} | {(*a, "OBJECT_LIST") for a in listed - defined}
    got = artifacts.artifact_list_gaps(spark, tables).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) and want
