SELECT count(*) AS n_rows, count(image) AS n_valid, count(*) - count(image) AS n_invalid FROM catalog_rows
