SELECT * FROM catalog_rows WHERE image IS NULL
