WITH days AS (
  SELECT source, delivered_at::DATE AS day, count(*) AS n_rows, count(*) - count(image) AS n_invalid
  FROM catalog_rows GROUP BY ALL
)
SELECT *, n_invalid / n_rows AS invalid_share, (
  SELECT sum(p.n_invalid)::DOUBLE / sum(p.n_rows)::DOUBLE FROM days p
  WHERE p.source = d.source AND p.day BETWEEN d.day - 7 AND d.day - 1
) AS prior_share
FROM days d
