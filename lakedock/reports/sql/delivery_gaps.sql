WITH active AS (SELECT DISTINCT source, archived_at::DATE AS day FROM archived_files),
spans AS (
  SELECT a.source, a.day, min(b.day) AS next_day
  FROM active a JOIN active b ON a.source = b.source AND b.day > a.day GROUP BY ALL
)
SELECT source, day + 1 AS gap_start, next_day - 1 AS gap_end, (next_day - day - 1)::INTEGER AS n_days
FROM spans WHERE next_day - day > 3
