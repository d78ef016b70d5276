SELECT source,
       nullif(regexp_replace(COLUMNS(* EXCLUDE (source, file_name, delivered_at)),
                             '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ''),
       1::BIGINT AS n_files
FROM catalog_rows r
WHERE r.image IS NULL
