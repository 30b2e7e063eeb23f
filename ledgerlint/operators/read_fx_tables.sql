-- Every quoted currency entry of every usable rate-table reply (DuckDB SQL over fx_docs).
WITH usable AS (
  SELECT * FROM fx_docs
  WHERE body IS NOT NULL AND trim(body) <> '' AND json_valid(body) AND json_type(body) = 'ARRAY'
    AND NOT EXISTS (SELECT 1 FROM json_each(body) x WHERE json_type(x.value) <> 'OBJECT')
),
tabs AS (
  SELECT u.doc_id, u.rate_table, u.fetched_at, CAST(t.key AS INTEGER) + 1 AS table_no, t.value AS tbl
  FROM usable u, json_each(u.body) t
),
entries AS (
  SELECT doc_id, rate_table, fetched_at, table_no,
         TRY_CAST(json_extract_string(tbl, '$.effectiveDate') AS DATE) AS valid_from,
         CAST(e.key AS INTEGER) + 1 AS entry_no, e.value AS e
  FROM tabs, json_each(tbl, '$.rates') e
)
SELECT doc_id, rate_table, fetched_at, valid_from, table_no, entry_no,
       json_extract_string(e, '$.code') AS currency_code,
       CASE WHEN json_type(e, '$.mid') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                 AND CAST(json_extract_string(e, '$.mid') AS DECIMAL(18,8)) >= 0
            THEN CAST(json_extract_string(e, '$.mid') AS DECIMAL(18,8)) END AS mid,
       CASE WHEN json_type(e, '$.bid') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                 AND CAST(json_extract_string(e, '$.bid') AS DECIMAL(18,8)) >= 0
            THEN CAST(json_extract_string(e, '$.bid') AS DECIMAL(18,8)) END AS bid,
       CASE WHEN json_type(e, '$.ask') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                 AND CAST(json_extract_string(e, '$.ask') AS DECIMAL(18,8)) >= 0
            THEN CAST(json_extract_string(e, '$.ask') AS DECIMAL(18,8)) END AS ask
FROM entries
WHERE regexp_full_match(coalesce(json_extract_string(e, '$.code'), ''), '[A-Z]{3}')
