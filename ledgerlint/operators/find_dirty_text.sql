-- Catalogue rows whose description holds edge whitespace, whitespace other than U+0020,
-- no-break or zero-width characters (DuckDB SQL over sales_part, one row per key).
WITH part AS (SELECT DISTINCT ON (contract, catalog_no) * FROM sales_part),
ws AS (SELECT '[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]' AS c,
              '[\x{9}-\x{D}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]' AS nonspace)
SELECT contract, catalog_no, catalog_desc
FROM part, ws
WHERE catalog_desc IS NOT NULL AND (
      regexp_matches(catalog_desc, '^' || ws.c) OR regexp_matches(catalog_desc, ws.c || '\z')
   OR regexp_matches(catalog_desc, ws.nonspace)
   OR regexp_matches(catalog_desc, '[\x{A0}\x{2007}\x{202F}\x{200B}-\x{200D}\x{FEFF}]'))
