SELECT * FROM catalog_rows WHERE image IS NOT NULL
