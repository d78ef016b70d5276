SELECT CASE grouping(source, category) WHEN 0 THEN 'category' WHEN 1 THEN 'source' ELSE 'total' END AS level,
       source, category, count(*) AS n_rows, count(image) AS n_valid, count(*) - count(image) AS n_invalid,
       count(image) / nullif(count(*), 0) AS valid_share
FROM catalog_rows GROUP BY ROLLUP (source, category)
