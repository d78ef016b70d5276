WITH files AS (
  SELECT d.*, coalesce(strlen(header) + 1 + (
    SELECT coalesce(sum(strlen(line) + 1), 0) FROM delivery_lines l WHERE l.delivery_id = d.delivery_id
  ), 0)::BIGINT AS n_bytes
  FROM deliveries d
)
SELECT delivery_id, source, file_name, f.n_bytes, a.n_bytes AS archived_bytes, archived_at,
       f.n_bytes <> a.n_bytes AS size_differs
FROM files f JOIN archived_files a USING (source, file_name)
