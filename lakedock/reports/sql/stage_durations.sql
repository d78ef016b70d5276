WITH ends AS (
  SELECT run_id, source, file_name, stage, min(logged_at) AS ended_at,
         list_position(['guard', 'raw', 'valid', 'invalid', 'archive'], stage) AS step
  FROM run_events WHERE status = 'ok' GROUP BY run_id, source, file_name, stage
), durations AS (
  SELECT source, b.stage, list((epoch_us(b.ended_at) - epoch_us(a.ended_at)) / 1e6) AS seconds
  FROM ends a JOIN ends b USING (run_id, source, file_name)
  WHERE b.step = a.step + 1 AND b.ended_at >= a.ended_at
  GROUP BY source, b.stage
)
SELECT source, stage, len(seconds) AS n_attempts,
       list_sort(seconds)[(n_attempts + 1) // 2] AS median_seconds,
       list_sort(seconds)[(n_attempts * 95 + 99) // 100] AS p95_seconds,
       list_max(seconds) AS max_seconds
FROM durations
