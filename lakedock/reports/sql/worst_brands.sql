WITH brands AS (
  SELECT source, lower(regexp_replace(brand, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS brand,
         count(*) - count(image) AS n_invalid, count(*) AS n_rows
  FROM catalog_rows GROUP BY 1, 2
)
SELECT source, (row_number() OVER (PARTITION BY source ORDER BY n_invalid DESC, brand))::INTEGER AS rank,
       brand, n_invalid, n_rows
FROM brands WHERE brand <> '' AND n_invalid > 0
QUALIFY rank <= 5
