"""Reference SQL statements shipped beside the jobs they describe.

Each ``*.sql`` file states, in plain DuckDB SQL over the raw tables, what
one job returns. The test suite runs them to cross-check the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str, package: str = "ledgerlint.operators") -> str:
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def tax_id_exceptions_sql() -> str:
    return ("SELECT party_id, party_name, party_type, country_code, raw_association_no, "
            "validation_status, validation_detail FROM (" + reference_sql("validate_tax_ids") +
            ") v WHERE needs_attention = 'Y' AND country_code IN "
            "('PL','GB','XI','DE','SK','IT','DK','FI','SE','FR','NL','BE') AND NOT starts_with(party_id, 'P')")


def tax_id_status_summary_sql() -> str:
    return ("SELECT party_type, country_code, validation_status, count(*) AS parties, "
            "count(*) FILTER (WHERE needs_attention = 'Y') AS needs_attention, "
            "(count(*) FILTER (WHERE needs_attention = 'Y'))::DOUBLE / count(*) AS share_attention FROM (" +
            reference_sql("validate_tax_ids") + ") v GROUP BY ALL")


def shared_tax_ids_sql() -> str:
    return ("SELECT country_code, normalized, count(*) AS parties, "
            "count(*) FILTER (WHERE party_type = 'CUSTOMER') AS customers, "
            "count(*) FILTER (WHERE party_type = 'SUPPLIER') AS suppliers, "
            "list_sort(list_distinct(list(party_type || ':' || party_id))) AS party_ids FROM (" +
            reference_sql("validate_tax_ids") + ") v WHERE validation_status LIKE '%\\_OK' ESCAPE '\\' "
            "GROUP BY ALL HAVING count(*) >= 2")


def dirty_text_summary_sql() -> str:
    ws = r"[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
    return f"""
WITH part AS (SELECT DISTINCT ON (contract, catalog_no) * FROM sales_part),
dirty AS ({reference_sql('find_dirty_text')}),
cleanup AS ({reference_sql('catalog_desc_cleanup')})
SELECT p.contract, count(*) AS parts,
  count(d.catalog_no) AS selected,
  count(*) FILTER (WHERE regexp_matches(p.catalog_desc, '^{ws}') OR regexp_matches(p.catalog_desc, '{ws}\\z')) AS edge_ws,
  count(*) FILTER (WHERE regexp_matches(p.catalog_desc, '[\\x{{9}}\\x{{A}}\\x{{D}}]')) AS ctrl,
  count(*) FILTER (WHERE regexp_matches(p.catalog_desc, '[\\x{{A0}}\\x{{2007}}\\x{{202F}}]')) AS nbsp,
  count(*) FILTER (WHERE regexp_matches(p.catalog_desc, '[\\x{{200B}}-\\x{{200D}}\\x{{FEFF}}]')) AS zero_width,
  count(*) FILTER (WHERE c.catalog_no IS NOT NULL AND c.old_desc IS DISTINCT FROM c.new_desc) AS changed
FROM part p
LEFT JOIN dirty d USING (contract, catalog_no)
LEFT JOIN cleanup c USING (contract, catalog_no)
GROUP BY p.contract"""


def fx_rate_history_sql() -> str:
    return f"""
WITH e AS ({reference_sql('read_fx_tables')}),
dated AS (SELECT * FROM e WHERE valid_from IS NOT NULL),
newest AS (
  SELECT * FROM dated
  QUALIFY (fetched_at, doc_id) = max((fetched_at, doc_id)) OVER (PARTITION BY rate_table, valid_from)
),
last_entry AS (
  SELECT * FROM newest
  QUALIFY row_number() OVER (PARTITION BY rate_table, valid_from, currency_code
                             ORDER BY table_no DESC, entry_no DESC) = 1
)
SELECT rate_table, valid_from, currency_code,
       CAST(coalesce(CAST(mid AS DECIMAL(19,9)), (coalesce(bid, 0) + coalesce(ask, 0)) / 2) AS DECIMAL(19,9)) AS currency_rate,
       CASE WHEN currency_code IN ('JPY', 'HUF', 'ISK') THEN 100 ELSE 1 END AS conv_factor, doc_id
FROM last_entry"""


def registry_worklist_sql() -> str:
    return f"""
SELECT nip, count(*) AS gaps FROM ({reference_sql('registry_gaps')}) g
WHERE regexp_full_match(coalesce(nip, ''), '[0-9]{{10}}')
  AND (6*CAST(substr(nip,1,1) AS INT) + 5*CAST(substr(nip,2,1) AS INT) + 7*CAST(substr(nip,3,1) AS INT)
     + 2*CAST(substr(nip,4,1) AS INT) + 3*CAST(substr(nip,5,1) AS INT) + 4*CAST(substr(nip,6,1) AS INT)
     + 5*CAST(substr(nip,7,1) AS INT) + 6*CAST(substr(nip,8,1) AS INT) + 7*CAST(substr(nip,9,1) AS INT)) % 11
     = CAST(substr(nip,10,1) AS INT)
GROUP BY nip"""


def fx_rejected_docs_sql() -> str:
    return """
WITH d AS (SELECT * FROM fx_docs),
whole AS (
  SELECT doc_id, rate_table, CAST(NULL AS INTEGER) AS table_no,
         CASE WHEN body IS NULL OR trim(body) = '' THEN 'EMPTY_BODY' ELSE 'BAD_JSON' END AS reason
  FROM d
  WHERE body IS NULL OR trim(body) = '' OR NOT json_valid(body) OR json_type(body) <> 'ARRAY'
     OR EXISTS (SELECT 1 FROM json_each(body) x WHERE json_type(x.value) <> 'OBJECT')
),
usable AS (SELECT * FROM d WHERE doc_id NOT IN (SELECT doc_id FROM whole)),
tabs AS (
  SELECT u.doc_id, u.rate_table, CAST(t.key AS INTEGER) + 1 AS table_no, t.value AS tbl
  FROM usable u, json_each(u.body) t
)
SELECT * FROM whole
UNION ALL
SELECT doc_id, rate_table, table_no, 'NO_RATES' FROM tabs
WHERE json_type(tbl, '$.rates') IS DISTINCT FROM 'ARRAY' OR json_array_length(tbl, '$.rates') = 0"""


def _fx_rated() -> str:
    return f"""SELECT *, CAST(coalesce(CAST(mid AS DECIMAL(19,9)), (coalesce(bid, 0) + coalesce(ask, 0)) / 2)
                          AS DECIMAL(19,9)) AS currency_rate
               FROM ({reference_sql('read_fx_tables')}) e WHERE valid_from IS NOT NULL"""


def fx_rate_revisions_sql() -> str:
    return f"""
SELECT rate_table, valid_from, currency_code, count(DISTINCT doc_id) AS documents,
       count(DISTINCT currency_rate) AS versions, min(currency_rate) AS min_rate, max(currency_rate) AS max_rate
FROM ({_fx_rated()}) r GROUP BY ALL HAVING count(DISTINCT currency_rate) >= 2"""


def fx_run_summary_sql() -> str:
    return f"""
WITH docs AS (SELECT rate_table, count(*) AS documents FROM fx_docs GROUP BY ALL),
rej AS (SELECT rate_table, count(*) FILTER (WHERE table_no IS NULL) AS rejected,
               count(*) FILTER (WHERE reason = 'NO_RATES') AS empty_tables
        FROM ({fx_rejected_docs_sql()}) x GROUP BY ALL),
ent AS (SELECT rate_table, count(*) AS entries, count(DISTINCT currency_code) AS currencies
        FROM ({reference_sql('read_fx_tables')}) e GROUP BY ALL),
hist AS (SELECT rate_table, max(valid_from) AS latest_valid_from FROM ({fx_rate_history_sql()}) h GROUP BY ALL)
SELECT d.rate_table, d.documents, coalesce(rej.rejected, 0) AS rejected, coalesce(rej.empty_tables, 0) AS empty_tables,
       coalesce(ent.entries, 0) AS entries, coalesce(ent.currencies, 0) AS currencies, hist.latest_valid_from
FROM docs d LEFT JOIN rej USING (rate_table) LEFT JOIN ent USING (rate_table) LEFT JOIN hist USING (rate_table)"""


def fx_rates_export_sql() -> str:
    return f"""
WITH h AS ({fx_rate_history_sql()})
SELECT rate_table, currency_code, valid_from, currency_rate, conv_factor FROM h
WHERE valid_from = (SELECT max(valid_from) FROM h h2 WHERE h2.rate_table = h.rate_table)
  AND (rate_table <> 'A' OR upper(currency_code) IN ('EUR', 'USD', 'JPY'))"""


def catalog_change_payloads_sql() -> str:
    return f"""
SELECT objid, objversion, 'CATALOG_DESC' || chr(31) || coalesce(new_desc, '') || chr(30) AS payload
FROM ({reference_sql('catalog_desc_cleanup')}) c"""


def mark_dirty_text_sql() -> str:
    ws = r"[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
    return f"""
WITH d AS ({reference_sql('find_dirty_text')}),
m AS (
  SELECT *, replace(replace(replace(catalog_desc, chr(9), '⟦TAB⟧'), chr(10), '⟦LF⟧'), chr(13), '⟦CR⟧') AS ctrl_marked,
         regexp_replace(regexp_replace(
           regexp_replace(regexp_replace(translate(catalog_desc, chr(9) || chr(10) || chr(13), '   '),
                                         '[\\x{{A0}}\\x{{2007}}\\x{{202F}}]', '⟦NBSP⟧', 'g'),
                          '[\\x{{200B}}-\\x{{200D}}\\x{{FEFF}}]', '⟦ZW⟧', 'g'),
           '^{ws}+', '⟦TRIM⟧'), '{ws}+$', '⟦TRIM⟧') AS marked
  FROM d
)
SELECT contract, catalog_no, catalog_desc, ctrl_marked, marked FROM m"""


def apply_catalog_changes_sql() -> str:
    return f"""
WITH part AS (SELECT DISTINCT ON (contract, catalog_no) * FROM sales_part),
c AS ({reference_sql('catalog_desc_cleanup')})
SELECT p.contract, p.catalog_no, CASE WHEN c.catalog_no IS NOT NULL THEN c.new_desc ELSE p.catalog_desc END AS catalog_desc,
       p.objid, p.objversion
FROM part p LEFT JOIN c USING (contract, catalog_no)"""


def _single_country_sql(countries: str, prefix: str, bare: str, core_re: str, check: str,
                        status_col: str, keep_p: bool) -> str:
    p_filter = "" if keep_p else "AND NOT starts_with(party_id, 'P')"
    return f"""
WITH u AS (
  SELECT customer_id AS party_id, NULLIF(name, '') AS party_name, 'CUSTOMER' AS party_type, country,
         association_no AS raw_association_no FROM customer_info
  WHERE association_no IS NOT NULL AND association_no <> '' AND country IN ({countries})
  UNION ALL
  SELECT supplier_id, NULLIF(name, ''), 'SUPPLIER', country, association_no FROM supplier_info
  WHERE association_no IS NOT NULL AND association_no <> '' AND country IN ({countries})
),
c AS (SELECT *, NULLIF(upper(regexp_replace(raw_association_no, '[^A-Za-z0-9]', '', 'g')), '') AS cleaned FROM u),
k AS (SELECT * FROM c WHERE cleaned IS NOT NULL AND NOT (regexp_matches(cleaned, '^[A-Z]{{2}}')
                                                       AND substr(cleaned, 1, 2) <> '{prefix}') {p_filter}),
n AS (SELECT *, CASE WHEN starts_with(cleaned, '{prefix}') THEN cleaned
                     WHEN regexp_matches(cleaned, '{bare}') THEN '{prefix}' || cleaned ELSE cleaned END
                AS normalized_association_no FROM k),
r AS (SELECT *, CASE WHEN regexp_matches(normalized_association_no, '{core_re}')
                     THEN regexp_extract(normalized_association_no, '{core_re}', 1) END AS core FROM n),
d AS (SELECT *, list_transform(string_split(core, ''), lambda x: CAST(x AS INTEGER)) AS d FROM r)
SELECT party_id, party_name, party_type, country, raw_association_no, normalized_association_no,
       CASE WHEN core IS NULL THEN 'NOT_VAT_LIKE' ELSE 'VAT_CHECKSUM_FAIL' END AS {status_col}, 'Y' AS needs_attention
FROM d WHERE core IS NULL OR NOT ({check})"""


def pl_nip_exceptions_sql() -> str:
    return _single_country_sql("'POLAND', 'POLSKA'", "PL", "^[0-9]{10}$", "^PL([0-9]{10})",
                               "list_sum([d[i] * [6,5,7,2,3,4,5,6,7][i] for i in range(1, 10)]) % 11 = d[10]",
                               "pl_vat_validation", keep_p=False)


def uk_vat_exceptions_sql() -> str:
    s = "list_sum([d[i] * [8,7,6,5,4,3,2,10,1][i] for i in range(1, 10)])"
    return _single_country_sql("'UNITED KINGDOM'", "GB", "^([0-9]{8}|[0-9]{9}|[0-9]{12})$", "^GB([0-9]{9})",
                               f"{s} % 97 = 0 OR ({s} + 55) % 97 = 0", "uk_vat_validation", keep_p=True)


def split_by_cache_sql() -> str:
    return f"""
WITH w AS ({registry_worklist_sql()}),
c AS (
  SELECT * FROM registry_cache
  QUALIFY row_number() OVER (PARTITION BY nip ORDER BY checked_at DESC,
      CASE status WHEN 'FOUND' THEN 0 WHEN 'NOT_FOUND' THEN 1 WHEN 'ERROR' THEN 2 ELSE 3 END) = 1
)
SELECT w.nip,
       CASE WHEN c.checked_at >= TIMESTAMPTZ '2026-09-15 00:00:00+00' - INTERVAL 30 DAY THEN 'fresh' ELSE 'due' END
         AS state,
       c.checked_at, c.status AS cached_status
FROM w LEFT JOIN c USING (nip)"""
