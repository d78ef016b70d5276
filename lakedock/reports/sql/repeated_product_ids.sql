SELECT source, file_name, product_id, count(*) AS n_rows,
       count(DISTINCT [name, brand, category, size, price, image]) AS n_versions,
       count(image) BETWEEN 1 AND count(*) - 1 AS on_both_sides
FROM catalog_rows WHERE product_id IS NOT NULL
GROUP BY source, file_name, product_id HAVING count(*) > 1
