WITH counted AS (
  SELECT source, file_name, count(*) AS n_rows, count(*) - count(image) AS n_invalid
  FROM catalog_rows GROUP BY ALL
)
SELECT counted.*, n_invalid / n_rows AS invalid_share, max_invalid_share,
       CASE WHEN NOT isnan(max_invalid_share) AND n_invalid / n_rows > max_invalid_share
            THEN 'held' ELSE 'passed' END AS verdict
FROM counted LEFT JOIN feed_rules USING (source)
