-- Saved alert state per fleet and key from states.csv lines; keys ignore case and the last
-- line of a key wins (DuckDB SQL over watcher_files).
WITH f AS (
  SELECT DISTINCT ON (fleet, file_name, line_no) * FROM watcher_files WHERE file_name = 'states.csv'
),
c AS (
  SELECT fleet, line_no, string_split(trim(line), ',') AS p FROM f
  WHERE trim(line) <> '' AND NOT starts_with(trim(line), '#') AND NOT starts_with(trim(line), ';')
),
rows AS (
  SELECT fleet, line_no, trim(p[1]) AS state_key, trim(p[2]) AS last_value,
         CASE WHEN regexp_full_match(trim(p[3]), '[+-]?[0-9]+') THEN coalesce(TRY_CAST(trim(p[3]) AS INTEGER), 0) ELSE 0 END AS retry_qty,
         CASE WHEN len(p) >= 4 AND regexp_full_match(trim(p[4]), '[+-]?[0-9]+') THEN coalesce(TRY_CAST(trim(p[4]) AS INTEGER), 0) ELSE 0 END AS alert_open
  FROM c WHERE len(p) >= 3
)
SELECT fleet, state_key, last_value, retry_qty, alert_open, line_no
FROM rows
QUALIFY row_number() OVER (PARTITION BY fleet, upper(state_key) ORDER BY line_no DESC) = 1
