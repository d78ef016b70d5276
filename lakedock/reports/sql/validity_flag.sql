SELECT *, CASE WHEN image IS NULL THEN 'invalid' ELSE 'valid' END AS flag FROM catalog_rows
