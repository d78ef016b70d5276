WITH runs AS (
  SELECT source, run_id, min(logged_at) AS started_at, max(logged_at) AS ended_at FROM run_events GROUP BY ALL
)
SELECT a.*, count(*) AS n_overlaps
FROM runs a JOIN runs b
  ON a.source = b.source AND a.run_id <> b.run_id AND a.started_at <= b.ended_at AND b.started_at <= a.ended_at
GROUP BY ALL
