WITH latest AS (
  SELECT * FROM run_events WHERE status = 'ok' AND stage IN ('raw', 'valid', 'invalid')
  QUALIFY 1 = row_number() OVER (
    PARTITION BY run_id, source, file_name, stage ORDER BY logged_at DESC, n_rows DESC NULLS LAST
  )
)
SELECT run_id, source, file_name,
       max(n_rows) FILTER (stage = 'raw') AS n_raw,
       max(n_rows) FILTER (stage = 'valid') AS n_valid,
       max(n_rows) FILTER (stage = 'invalid') AS n_invalid,
       n_raw - n_valid - n_invalid AS difference
FROM latest GROUP BY run_id, source, file_name
HAVING count(*) = 3 AND difference IS DISTINCT FROM 0
