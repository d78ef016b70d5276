WITH files AS (
  SELECT d.*, coalesce(strlen(header) + 1 + (
    SELECT coalesce(sum(strlen(line) + 1), 0) FROM delivery_lines l WHERE l.delivery_id = d.delivery_id
  ), 0)::BIGINT AS n_bytes
  FROM deliveries d
), classed AS (
  SELECT f.*, CASE WHEN NOT regexp_full_match(file_name, '(?s)product_catalog_.*\.csv') THEN 'unmatched'
                   WHEN a.archived_at IS NOT NULL THEN 'blocked' ELSE 'pending' END AS class
  FROM files f LEFT JOIN archived_files a USING (source, file_name)
)
SELECT source,
       count(*) FILTER (class = 'unmatched') AS n_unmatched,
       count(*) FILTER (class = 'blocked') AS n_blocked,
       count(*) FILTER (class = 'pending') AS n_pending,
       coalesce(sum(n_bytes) FILTER (class = 'pending'), 0)::BIGINT AS pending_bytes,
       min(arrived_at) FILTER (class = 'pending') AS oldest_pending_at
FROM classed GROUP BY source
