SELECT nullif(regexp_replace(COLUMNS(* EXCLUDE (delivered_at)), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')
FROM catalog_rows
