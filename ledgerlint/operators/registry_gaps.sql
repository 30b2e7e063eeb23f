-- Company identities lacking a REGON or KRS, with existing values and the registry NIP (DuckDB SQL).
WITH ids AS (SELECT DISTINCT company, identity, party_type_db FROM identity_invoice_info),
props AS (
  SELECT company, identity, party_type_db,
         max(CASE WHEN code = 'REGON' THEN value END) AS existing_regon,
         max(CASE WHEN code = 'KRS' THEN value END) AS existing_krs
  FROM (SELECT DISTINCT ON (company, identity, party_type_db, code) * FROM party_type_id_property)
  WHERE code IN ('REGON', 'KRS') GROUP BY ALL
),
parties AS (
  SELECT 'CUSTOMER' AS party_type_db, customer_id AS identity, association_no FROM customer_info
  UNION ALL SELECT 'SUPPLIER', supplier_id, association_no FROM supplier_info
)
SELECT i.company, i.identity, i.party_type_db, p.existing_regon, p.existing_krs,
       NULLIF(regexp_replace(upper(regexp_replace(NULLIF(pt.association_no, ''), '[ -]', '', 'g')), '^PL', ''), '') AS nip
FROM ids i
LEFT JOIN props p USING (company, identity, party_type_db)
LEFT JOIN parties pt ON pt.party_type_db = i.party_type_db AND pt.identity = i.identity
WHERE coalesce(p.existing_regon, '') = '' OR coalesce(p.existing_krs, '') = ''
