WITH candidates AS (
  SELECT source, product_id, delivered_at, max(image) AS image
  FROM catalog_rows WHERE image IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
), rejects AS (
  SELECT * FROM catalog_rows WHERE image IS NULL
)
SELECT r.source, r.file_name, r.delivered_at, r.product_id, c.image AS recovered_image, c.delivered_at AS recovered_from
FROM rejects r
ASOF LEFT JOIN candidates c ON r.source = c.source AND r.product_id = c.product_id AND r.delivered_at > c.delivered_at
