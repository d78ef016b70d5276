WITH versions AS (
  SELECT *, [image, name, brand, category, size, price] AS now FROM catalog_rows
  WHERE product_id IS NOT NULL
  QUALIFY 1 = row_number() OVER (
    PARTITION BY source, product_id, file_name
    ORDER BY delivered_at DESC, image DESC NULLS LAST, name DESC NULLS LAST, brand DESC NULLS LAST,
             category DESC NULLS LAST, size DESC NULLS LAST, price DESC NULLS LAST
  )
), paired AS (
  SELECT *, lag(now) OVER (PARTITION BY source, product_id ORDER BY delivered_at, file_name) AS before FROM versions
)
SELECT source, file_name,
       count(*) FILTER (before IS NULL) AS n_new,
       count(*) FILTER (before IS NOT NULL AND now IS DISTINCT FROM before) AS n_changed,
       count(*) FILTER (now IS NOT DISTINCT FROM before) AS n_unchanged,
       count(*) FILTER (before IS NOT NULL AND before[1] IS NULL AND image IS NOT NULL) AS n_image_gained,
       count(*) FILTER (before[1] IS NOT NULL AND image IS NULL) AS n_image_lost
FROM paired GROUP BY source, file_name
