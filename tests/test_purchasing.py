"""Mails of purchase orders: recipients, documents and print jobs against plain Python."""

from __future__ import annotations

import base64
import re

import pytest

from ledgerlint.plans import purchasing as plans
from ledgerlint.sources.tables import read_table


@pytest.fixture(params=["sf_mid", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def decoded(text) -> bytes:
    try:
        return base64.b64decode(re.sub(r"\s", "", text or ""), validate=True)
    except ValueError:
        return b""


def test_recipients_are_the_suppliers_own_addresses(spark, tables):
    values: dict = {}
    for r in read_table(spark, tables, "comm_method").collect():
        if r.party_type_db == "SUPPLIER" and r.name == "ORDERS" and r.value and (r.identity or "").strip():
            values.setdefault(r.identity, []).append(r.value)
    orders = [r for r in read_table(spark, tables, "purchase_order").collect() if r.objstate in ("Confirmed", "Released")]
    want = {}
    for r in orders:
        first: dict = {}
        for value in sorted(values.get(r.vendor_no, [])):
            for address in re.split(r"[;,\s]+", value):
                if "@" in address:
                    first.setdefault(address.lower(), address)
        want[r.order_no] = ";".join(first.values()) or plans.DEFAULT_RECIPIENT
    found = plans.supplier_recipients(spark, tables).collect()
    assert {r.order_no: r.recipients for r in found} == want and len(found) == len(want)


def test_documents_and_print_jobs_of_a_run(spark, tables):
    tags = {r.run_tag for r in plans.eligible_orders(spark, tables).collect() if r.run_tag}
    documents, jobs = {}, {}
    for r in sorted(read_table(spark, tables, "pdf_archive").collect(), key=lambda r: r.result_key):
        if r.run_id in tags and decoded(r.pdf):
            documents.setdefault(r.run_id, (r.result_key, decoded(r.pdf)))
        if r.run_id in tags and r.print_job_id is not None:
            jobs[r.run_id] = min(r.print_job_id, jobs.get(r.run_id, r.print_job_id))
    found = plans.documents_by_tag(spark, tables).collect()
    assert {r.run_tag: (r.result_key, bytes(r.pdf)) for r in found} == documents and len(found) == len(documents)
    assert {r.run_tag: r.print_job_id for r in plans.print_jobs_by_tag(spark, tables).collect()} == jobs


def test_outbox_sends_what_the_dispatch_report_promises(spark, tables):
    outcome = {r.order_no: r.outcome for r in plans.order_dispatch_report(spark, tables).collect()}
    mails = plans.purchase_order_outbox(spark, tables).collect()
    assert sorted(r.order_no for r in mails) == sorted(n for n, o in outcome.items() if o in ("READY", "DEFAULT_ADDRESS"))
    for r in mails:
        assert (r.recipients == plans.DEFAULT_RECIPIENT) == (outcome[r.order_no] == "DEFAULT_ADDRESS")
        assert r.subject.endswith(r.order_no) and r.order_no in r.file_name and r.attachment
