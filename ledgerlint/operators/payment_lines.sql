-- Payment lines of suppliers whose country is exactly 'POLAND', with digit-only NIP and
-- 26-digit account (DuckDB SQL over proposal_ledger_item and supplier_info).
WITH items AS (
  SELECT DISTINCT ON (company, proposal_id, proposal_item_id) * FROM proposal_ledger_item
),
lines AS (
  SELECT i.*, NULLIF(regexp_replace(coalesce(i.tax_id_number, ''), '[^0-9]', '', 'g'), '') AS nip,
         regexp_replace(coalesce(i.address_id, ''), '[^0-9]', '', 'g') AS digits
  FROM items i
  WHERE i.identity IN (SELECT supplier_id FROM supplier_info WHERE country = 'POLAND')
)
SELECT company, proposal_id, proposal_item_id, identity, objid, objversion, proposal_date, nip,
       CASE WHEN length(digits) = 26 THEN digits END AS account, nip IS NULL AS skipped
FROM lines
