WITH sized AS (
  SELECT source, file_name, count(image) AS n_with, count(*) - count(image) AS n_without,
         (count(*) - count(image)) / count(*) AS share
  FROM catalog_rows GROUP BY ALL
), limited AS (
  SELECT s.*, f.max_invalid_share AS agreed,
         CASE WHEN r.source IS NULL THEN f.max_invalid_share ELSE r.max_invalid_share END AS revised
  FROM sized s LEFT JOIN feed_rules f ON s.source = f.source LEFT JOIN revised_limits r ON s.source = r.source
), judged AS (
  SELECT *, CASE WHEN agreed IS NULL OR isnan(agreed) OR share <= agreed THEN 'passed'
                 WHEN revised IS NULL OR isnan(revised) OR share <= revised THEN 'released' ELSE 'held' END AS status
  FROM limited
)
SELECT source, file_name, status, if(status = 'held', 0, n_with) AS n_valid, if(status = 'held', 0, n_without) AS n_invalid,
       if(status = 'held', n_with + n_without, 0) AS n_quarantined
FROM judged
