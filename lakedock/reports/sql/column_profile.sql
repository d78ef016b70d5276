WITH cells AS (
  SELECT CASE WHEN image IS NULL THEN 'invalid' ELSE 'valid' END AS flag,
         unnest(['product_id', 'name', 'brand', 'category', 'size', 'price', 'image']) AS column_name,
         unnest([product_id, name, brand, category, size, price, image]) AS value
  FROM catalog_rows
)
SELECT flag, column_name, count(*) AS n_rows, count(*) - count(value) AS n_null,
       count(*) FILTER (regexp_full_match(value, '[\x00-\x20]*')) AS n_blank,
       count(*) FILTER (regexp_matches(value, '^[\x00-\x20]|[\x00-\x20]$')
                        AND regexp_matches(value, '[^\x00-\x20]')) AS n_padded,
       count(*) FILTER (contains(value, chr(65533))) AS n_damaged,
       count(DISTINCT value) AS n_distinct, max(length(value))::INTEGER AS max_length
FROM cells GROUP BY flag, column_name
