WITH moments AS (
  SELECT source, product_id, delivered_at AS from_at, max(image) AS image
  FROM catalog_rows WHERE product_id IS NOT NULL GROUP BY ALL
), starts AS (
  SELECT * FROM moments
  WINDOW w AS (PARTITION BY source, product_id ORDER BY from_at)
  QUALIFY row_number() OVER w = 1 OR image IS DISTINCT FROM lag(image) OVER w
)
SELECT source, product_id, from_at, lead(from_at) OVER (PARTITION BY source, product_id ORDER BY from_at) AS to_at,
       image, CASE WHEN image IS NULL THEN 'invalid' ELSE 'valid' END AS flag
FROM starts
