-- Per day: documents, the iteration count of the lowest file_no and the valid masks in file
-- order (DuckDB SQL over whitelist_docs).
WITH docs AS (
  SELECT DISTINCT ON (snapshot_date, file_no) * FROM whitelist_docs
),
parsed AS (
  SELECT snapshot_date, file_no,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS doc
  FROM docs
),
rounds AS (
  SELECT snapshot_date, count(*)::INTEGER AS documents,
         arg_min(trim(json_extract_string(doc, '$.naglowek.liczbaTransformacji')), file_no) AS raw_rounds
  FROM parsed GROUP BY snapshot_date
),
mask_lists AS (
  SELECT snapshot_date, file_no,
         list_concat(coalesce(CAST(json_extract(doc, '$.maski') AS VARCHAR[]), []),
                     coalesce(CAST(json_extract(doc, '$.maskiRachunkowWirtualnych') AS VARCHAR[]), []),
                     coalesce(CAST(json_extract(doc, '$.maskiRachunkiWirtualne') AS VARCHAR[]), [])) AS l
  FROM parsed WHERE doc IS NOT NULL
),
masks AS (
  SELECT snapshot_date, file_no, pos, trim(m) AS mask
  FROM (SELECT snapshot_date, file_no, unnest(l) AS m, unnest(range(1, len(l) + 1)) AS pos FROM mask_lists)
  WHERE regexp_full_match(trim(m), '[0-9XY]{26}')
),
ordered AS (
  SELECT snapshot_date, list(mask ORDER BY file_no, pos) AS masks FROM masks GROUP BY snapshot_date
)
SELECT r.snapshot_date, r.documents,
       CASE WHEN regexp_full_match(coalesce(r.raw_rounds, ''), '[+-]?[0-9]+')
                 AND TRY_CAST(r.raw_rounds AS INTEGER) > 0 THEN TRY_CAST(r.raw_rounds AS INTEGER) ELSE 1 END AS rounds,
       coalesce(o.masks, []) AS masks
FROM rounds r LEFT JOIN ordered o USING (snapshot_date)
