WITH audited AS (
  SELECT source, file_name, min(logged_at) FILTER (stage = 'archive' AND status = 'ok') AS logged_at
  FROM run_events GROUP BY ALL
)
SELECT source, file_name, CASE WHEN archived_at IS NULL THEN 'not_in_archive' ELSE 'not_in_audit' END AS problem,
       logged_at, archived_at
FROM audited LEFT JOIN archived_files USING (source, file_name)
WHERE (logged_at IS NULL) <> (archived_at IS NULL)
