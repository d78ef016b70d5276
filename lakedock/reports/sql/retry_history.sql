SELECT source, file_name, count(DISTINCT run_id) AS n_attempts,
       count(DISTINCT run_id) FILTER (status = 'failed') AS n_failed,
       count(DISTINCT run_id) FILTER (status = 'skipped') AS n_skipped,
       min(logged_at) AS first_logged_at,
       min(logged_at) FILTER (stage = 'archive' AND status = 'ok') AS archived_at,
       first(stage ORDER BY logged_at DESC, stage DESC) FILTER (status = 'failed') AS last_failed_stage
FROM run_events GROUP BY source, file_name
