SELECT * FROM catalog_rows
WHERE product_id IS NOT NULL AND image IS NOT NULL
QUALIFY 1 = row_number() OVER (
  PARTITION BY source, product_id
  ORDER BY delivered_at DESC, file_name DESC, image DESC, name DESC NULLS LAST, brand DESC NULLS LAST,
           category DESC NULLS LAST, size DESC NULLS LAST, price DESC NULLS LAST
)
