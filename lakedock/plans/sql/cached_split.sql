SELECT nullif(regexp_replace(COLUMNS(* EXCLUDE (delivered_at)), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ''),
       CASE WHEN r.image IS NULL THEN 'invalid' ELSE 'valid' END AS flag
FROM catalog_rows r
