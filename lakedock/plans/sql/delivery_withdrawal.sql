SELECT source, file_name,
       count(*) FILTER (archived_at IS NULL) AS n_withdrawn,
       count(archived_at) AS n_raw,
       count(archived_at) FILTER (image IS NOT NULL) AS n_valid,
       count(archived_at) FILTER (image IS NULL) AS n_invalid
FROM catalog_rows
LEFT JOIN (SELECT source, file_name, min(archived_at) AS archived_at FROM archived_files GROUP BY ALL)
  USING (source, file_name)
GROUP BY source, file_name
