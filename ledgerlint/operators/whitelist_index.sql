-- Distinct (snapshot_date, hash) of active and exempt taxpayer digests of each day's documents
-- (DuckDB SQL over whitelist_docs; documents that are not JSON objects contribute nothing).
WITH docs AS (
  SELECT DISTINCT ON (snapshot_date, file_no) * FROM whitelist_docs
),
objects AS (
  SELECT snapshot_date, body FROM docs WHERE json_valid(body) AND json_type(body) = 'OBJECT'
),
hashes AS (
  SELECT snapshot_date, unnest(coalesce(CAST(json_extract(body, '$.skrotyPodatnikowCzynnych') AS VARCHAR[]), [])) AS h
  FROM objects
  UNION ALL
  SELECT snapshot_date, unnest(coalesce(CAST(json_extract(body, '$.skrotyPodatnikowZwolnionych') AS VARCHAR[]), []))
  FROM objects
)
SELECT DISTINCT snapshot_date, trim(h) AS hash FROM hashes WHERE h IS NOT NULL AND trim(h) <> ''
