WITH ruled AS (
  SELECT r.*, [lower(c) FOR c IN coalesce(required_columns, ['image']) IF c IS NOT NULL] AS required
  FROM catalog_rows r LEFT JOIN feed_rules USING (source)
), judged AS (
  SELECT * EXCLUDE (required), nullif(array_to_string([
    c FOR c, i IN ['product_id', 'name', 'brand', 'category', 'size', 'price', 'image']
    IF list_contains(required, c) AND [product_id, name, brand, category, size, price, image][i] IS NULL
  ], ','), '') AS missing
  FROM ruled
  WHERE list_has_all(['product_id', 'name', 'brand', 'category', 'size', 'price', 'image'], required)
)
SELECT * EXCLUDE (missing), CASE WHEN missing IS NULL THEN 'valid' ELSE 'invalid' END AS flag, missing
FROM judged
