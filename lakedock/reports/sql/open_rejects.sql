WITH marked AS (
  SELECT *, max(delivered_at) FILTER (image IS NOT NULL) OVER (PARTITION BY source, product_id) AS last_valid_at
  FROM catalog_rows WHERE product_id IS NOT NULL
)
SELECT source, product_id, min(delivered_at) AS rejected_since, max(delivered_at) AS last_rejected_at,
       count(DISTINCT file_name) AS n_deliveries, last_valid_at
FROM marked WHERE last_valid_at IS NULL OR delivered_at > last_valid_at
GROUP BY source, product_id, last_valid_at
