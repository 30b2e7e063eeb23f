-- Per fleet: watcher settings from the lines of watcher.conf before '[devices]'
-- (DuckDB SQL over watcher_files).
WITH f AS (
  SELECT DISTINCT ON (fleet, file_name, line_no) * FROM watcher_files WHERE file_name = 'watcher.conf'
),
c AS (
  SELECT fleet, line_no, trim(line) AS t FROM f
  WHERE trim(line) <> '' AND NOT starts_with(trim(line), '#') AND NOT starts_with(trim(line), ';')
),
m AS (
  SELECT *, max(CASE WHEN lower(t) = '[devices]' THEN 1 ELSE 0 END)
              OVER (PARTITION BY fleet ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS in_devices
  FROM c
),
kv AS (
  SELECT fleet, line_no, lower(trim(substr(t, 1, strpos(t, '=') - 1))) AS k,
         trim(split_part(substr(t, strpos(t, '=') + 1), ';', 1)) AS v
  FROM m WHERE in_devices = 0 AND strpos(t, '=') > 1
),
latest AS (SELECT fleet, k, arg_max(v, line_no) AS v FROM kv GROUP BY fleet, k),
p AS (
  SELECT fleet,
         max(v) FILTER (WHERE k = 'retry_qty_then_alert') AS retry,
         max(v) FILTER (WHERE k = 'debug') AS debug,
         max(v) FILTER (WHERE k = 'reported_by') AS reported_by,
         max(v) FILTER (WHERE k = 'reported_by_id') AS reported_by_id,
         max(v) FILTER (WHERE k = 'org_code') AS org_code,
         max(v) FILTER (WHERE k = 'pm_type') AS pm_type,
         max(v) FILTER (WHERE k = 'connection_type_db') AS connection_type_db,
         max(v) FILTER (WHERE k = 'source') AS source,
         max(v) FILTER (WHERE k = 'source_id') AS source_id
  FROM latest GROUP BY fleet
)
SELECT fl.fleet,
       CASE WHEN regexp_full_match(coalesce(p.retry, ''), '[+-]?[0-9]+') AND TRY_CAST(p.retry AS INTEGER) > 0
            THEN TRY_CAST(p.retry AS INTEGER) ELSE 5 END AS retry_qty_then_alert,
       p.reported_by, p.reported_by_id, p.org_code, p.pm_type, p.connection_type_db, p.source, p.source_id,
       coalesce(lower(p.debug) IN ('1', 'true', 'yes', 'y', 'on'), false) AS debug
FROM (SELECT DISTINCT fleet FROM f) fl LEFT JOIN p USING (fleet)
