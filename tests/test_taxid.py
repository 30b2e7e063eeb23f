"""Tax ID audit: rule vectors, and the Spark plan against the reference SQL."""

from __future__ import annotations

import pytest

from ledgerlint import sql
from ledgerlint.plans import taxid as plans
from tests.oracle import assert_same


VECTORS = [
    # (country, value, expected status)
    ("PL", "123-456-32-18", "VAT_PL_OK"), ("PL", "PL1234563218999", "VAT_PL_OK"),
    ("PL", "1234563219", "VAT_CHECKSUM_FAIL"), ("PL", "1234567890", "VAT_CHECKSUM_FAIL"),
    ("GB", "123456782", "VAT_GB_OK"), ("GB", "123456727", "VAT_GB_OK"), ("GB", "123456782001", "VAT_GB_OK"),
    ("GB", "123456789", "VAT_CHECKSUM_FAIL"), ("XI", "123456782", "VAT_GB_OK"),
    ("DE", "123456788", "VAT_DE_OK"), ("DE", "123456789", "VAT_CHECKSUM_FAIL"),
    ("SK", "2020000004", "VAT_SK_OK"), ("SK", "2020000005", "VAT_CHECKSUM_FAIL"),
    ("IT", "12345678907", "VAT_IT_OK"), ("IT", "12345678903", "VAT_CHECKSUM_FAIL"),
    ("DK", "12345674", "VAT_DK_OK"), ("DK", "12345675", "VAT_CHECKSUM_FAIL"),
    ("FI", "12345671", "VAT_FI_OK"), ("FI", "12345672", "VAT_CHECKSUM_FAIL"),
    ("SE", "123456789701", "VAT_SE_OK"), ("SE", "123456789001", "VAT_CHECKSUM_FAIL"),
    ("FR", "32123456789", "VAT_FR_OK"), ("FR", "33123456789", "VAT_CHECKSUM_FAIL"),
    ("NL", "123456782B01", "VAT_NL_OK"), ("NL", "123456783B01", "VAT_CHECKSUM_FAIL"),
    ("BE", "0123456749", "VAT_BE_OK"), ("BE", "0123456705", "VAT_BE_OK"),
    ("BE", "0123456750", "VAT_CHECKSUM_FAIL"), ("BE", "0000009797", "VAT_CHECKSUM_FAIL"),
    ("PL", "12345", "NOT_VAT_LIKE"), ("GB", "12345678", "NOT_VAT_LIKE"), ("GB", "GB1234567820", "NOT_VAT_LIKE"),
    ("ES", "ESB1234567", "FORMAT_ONLY"), ("PL", "１２３４５６３２１８", None),
]


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_validate_matches_reference_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same(plans.validate_tax_ids(spark, tables), tables, sql.reference_sql("validate_tax_ids"))


def test_reports_match_reference_sql(spark, sf_mid):
    assert_same(plans.tax_id_exceptions(spark, sf_mid), sf_mid, sql.tax_id_exceptions_sql())
    assert_same(plans.tax_id_status_summary(spark, sf_mid), sf_mid, sql.tax_id_status_summary_sql())
    assert_same(plans.shared_tax_ids(spark, sf_mid), sf_mid, sql.shared_tax_ids_sql())
