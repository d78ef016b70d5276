WITH latest AS (
  SELECT source, file_name FROM catalog_rows GROUP BY source, file_name
  QUALIFY 1 = row_number() OVER (PARTITION BY source ORDER BY max(delivered_at) DESC, file_name DESC)
)
SELECT source, file_name,
       nullif(regexp_replace(COLUMNS(* EXCLUDE (source, file_name, delivered_at)), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')
FROM catalog_rows SEMI JOIN latest USING (source, file_name) WHERE image IS NULL
