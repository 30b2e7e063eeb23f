-- Tax ID classification of every customer and supplier, stated in DuckDB SQL.
-- Used to cross-check the Spark job; reads the tables customer_info and supplier_info.
WITH unified AS (
  SELECT customer_id AS party_id, NULLIF(name, '') AS party_name, 'CUSTOMER' AS party_type,
         association_no AS raw_association_no, NULLIF(upper(trim(country_db, ' ')), '') AS country_code
  FROM customer_info WHERE association_no IS NOT NULL AND association_no <> ''
  UNION ALL
  SELECT supplier_id, NULLIF(name, ''), 'SUPPLIER', association_no, NULLIF(upper(trim(country_db, ' ')), '')
  FROM supplier_info WHERE association_no IS NOT NULL AND association_no <> ''
),
cleaned AS (
  SELECT *, NULLIF(upper(regexp_replace(raw_association_no, '[^A-Za-z0-9]', '', 'g')), '') AS cleaned
  FROM unified
),
kept AS (
  SELECT * FROM cleaned
  WHERE NOT (country_code IS NOT NULL AND (cleaned IS NULL OR
             (regexp_matches(cleaned, '^[A-Z]{2}') AND substr(cleaned, 1, 2) <> country_code)))
),
rules AS (
  SELECT * FROM (VALUES
    ('PL', '^[0-9]{10}$', '^PL([0-9]{10})', 'PL NIP: checksum fail'),
    ('GB', '^([0-9]{9}([0-9]{3})?|[0-9]{8})$', '^(?:GB|XI)([0-9]{9})(?:[0-9]{3})?$', 'UK VAT: checksum fail'),
    ('XI', '^([0-9]{9}([0-9]{3})?|[0-9]{8})$', '^(?:GB|XI)([0-9]{9})(?:[0-9]{3})?$', 'UK VAT: checksum fail'),
    ('DE', '^[0-9]{9}$', '^DE([0-9]{9})', 'DE USt-IdNr: checksum fail'),
    ('SK', '^[0-9]{10}$', '^SK([0-9]{10})', 'SK VAT: not divisible by 11'),
    ('IT', '^[0-9]{11}$', '^IT([0-9]{11})', 'IT VAT: checksum fail'),
    ('DK', '^[0-9]{8}$', '^DK([0-9]{8})', 'DK VAT: checksum fail'),
    ('FI', '^[0-9]{8}$', '^FI([0-9]{8})', 'FI VAT: checksum fail'),
    ('SE', '^[0-9]{10}01$', '^SE([0-9]{10})01$', 'SE VAT: Luhn fail'),
    ('FR', '^[0-9]{11}$', '^FR([0-9]{11})$', 'FR VAT: key mismatch'),
    ('NL', '^[0-9]{9}B[0-9]{2}$', '^NL([0-9]{9})B[0-9]{2}$', 'NL VAT: 11-proef fail'),
    ('BE', '^[0-9]{10}$', '^BE([0-9]{10})$', 'BE VAT: checksum fail')
  ) t(code, bare, core_re, failure)
),
normalized AS (
  SELECT k.*, r.code AS rule_code, r.core_re, r.failure,
         CASE WHEN r.code IS NOT NULL AND NOT regexp_matches(k.cleaned, '^[A-Z]{2}')
                   AND regexp_matches(k.cleaned, r.bare)
              THEN k.country_code || k.cleaned ELSE k.cleaned END AS normalized
  FROM kept k LEFT JOIN rules r ON r.code = k.country_code
),
cored AS (
  SELECT *,
         CASE WHEN rule_code IS NOT NULL AND regexp_matches(normalized, core_re)
              THEN regexp_extract(normalized, core_re, 1) END AS core
  FROM normalized
),
digits AS (
  SELECT *, list_transform(string_split(core, ''), lambda x: CAST(x AS INTEGER)) AS d FROM cored
),
checked AS (
  SELECT *,
    CASE
      WHEN core IS NULL THEN NULL
      WHEN rule_code = 'PL' THEN list_sum([d[i] * [6,5,7,2,3,4,5,6,7][i] for i in range(1, 10)]) % 11 = d[10]
      WHEN rule_code IN ('GB', 'XI') THEN
        list_sum([d[i] * [8,7,6,5,4,3,2,10,1][i] for i in range(1, 10)]) % 97 = 0
        OR (list_sum([d[i] * [8,7,6,5,4,3,2,10,1][i] for i in range(1, 10)]) + 55) % 97 = 0
      WHEN rule_code = 'DE' THEN
        (11 - list_reduce(list_prepend(10, d[1:8]), lambda p, x: (2 * (CASE WHEN (x + p) % 10 = 0 THEN 10 ELSE (x + p) % 10 END)) % 11)) % 10 = d[9]
      WHEN rule_code = 'SK' THEN CAST(core AS BIGINT) % 11 = 0
      WHEN rule_code = 'IT' THEN
        (d[1] + d[3] + d[5] + d[7] + d[9]
         + list_sum([[0,2,4,6,8,1,3,5,7,9][d[i] + 1] for i in [2, 4, 6, 8, 10]])) % 10 = d[11]
      WHEN rule_code = 'DK' THEN list_sum([d[i] * [2,7,6,5,4,3,2,1][i] for i in range(1, 9)]) % 11 = 0
      WHEN rule_code = 'FI' THEN
        CASE WHEN list_sum([d[i] * [7,9,10,5,8,4,2][i] for i in range(1, 8)]) % 11 = 0 THEN d[8] = 0
             WHEN list_sum([d[i] * [7,9,10,5,8,4,2][i] for i in range(1, 8)]) % 11 = 1 THEN false
             ELSE 11 - list_sum([d[i] * [7,9,10,5,8,4,2][i] for i in range(1, 8)]) % 11 = d[8] END
      WHEN rule_code = 'SE' THEN
        list_sum([CASE WHEN i % 2 = 1 THEN [0,2,4,6,8,1,3,5,7,9][d[i] + 1] ELSE d[i] END for i in range(1, 11)]) % 10 = 0
      WHEN rule_code = 'FR' THEN CAST(substr(core, 1, 2) AS INTEGER) = (12 + 3 * (CAST(substr(core, 3, 9) AS BIGINT) % 97)) % 97
      WHEN rule_code = 'NL' THEN list_sum([d[i] * [9,8,7,6,5,4,3,2,-1][i] for i in range(1, 10)]) % 11 = 0
      WHEN rule_code = 'BE' THEN
        CAST(substr(core, 9, 2) AS INTEGER) = (97 - CAST(substr(core, 1, 8) AS BIGINT) % 97) % 97
        OR CAST(substr(core, 9, 2) AS INTEGER) = (97 - CAST(substr(core, 1, 9) AS BIGINT) % 97) % 97
    END AS ok,
    coalesce(regexp_matches(normalized, '^[A-Z]{2}[A-Z0-9]{2,}$'), false) AS vat_like
  FROM digits
)
SELECT party_id, party_type, party_name, country_code, raw_association_no, cleaned, normalized,
  CASE WHEN rule_code IS NOT NULL AND core IS NULL THEN 'NOT_VAT_LIKE'
       WHEN rule_code IS NOT NULL AND ok THEN 'VAT_' || CASE WHEN rule_code = 'XI' THEN 'GB' ELSE rule_code END || '_OK'
       WHEN rule_code IS NOT NULL THEN 'VAT_CHECKSUM_FAIL'
       WHEN vat_like THEN 'FORMAT_ONLY' ELSE 'NOT_VAT_LIKE' END AS validation_status,
  CASE WHEN rule_code IS NOT NULL AND core IS NULL THEN 'Missing expected format for country'
       WHEN rule_code IS NOT NULL AND NOT ok THEN failure
       WHEN vat_like THEN 'Format only (no checksum rules for this country)' END AS validation_detail,
  CASE WHEN rule_code IS NOT NULL AND core IS NOT NULL AND ok THEN 'N' ELSE 'Y' END AS needs_attention
FROM checked
