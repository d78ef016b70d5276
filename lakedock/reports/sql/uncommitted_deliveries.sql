SELECT source, file_name, max(delivered_at) AS delivered_at, count(*) AS n_rows, count(image) AS n_valid
FROM catalog_rows ANTI JOIN archived_files USING (source, file_name)
GROUP BY source, file_name
