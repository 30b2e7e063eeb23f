"""More jobs against their reference SQL, on the mid-size and the odd tables."""

from __future__ import annotations

import pytest

from ledgerlint import sql
from ledgerlint.plans import catalog, fx, taxid
from tests.oracle import assert_same

CASES = [
    (fx.fx_rejected_docs, sql.fx_rejected_docs_sql),
    (fx.fx_rate_revisions, sql.fx_rate_revisions_sql),
    (fx.fx_run_summary, sql.fx_run_summary_sql),
    (fx.fx_rates_export, sql.fx_rates_export_sql),
    (catalog.catalog_change_payloads, sql.catalog_change_payloads_sql),
    (catalog.mark_dirty_text, sql.mark_dirty_text_sql),
    (catalog.apply_catalog_changes, sql.apply_catalog_changes_sql),
    (taxid.pl_nip_exceptions, sql.pl_nip_exceptions_sql),
    (taxid.uk_vat_exceptions, sql.uk_vat_exceptions_sql),
]


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, request, which, job, statement):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), tables, statement())
