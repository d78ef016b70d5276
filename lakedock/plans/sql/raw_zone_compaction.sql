SELECT source, strftime(delivered_at, '%Y-%m') AS month, count(*) AS n_rows, count(image) AS n_valid,
       count(DISTINCT file_name) AS n_deliveries, ceil(count(*) / 1000000)::BIGINT AS n_files
FROM catalog_rows
GROUP BY 1, 2
