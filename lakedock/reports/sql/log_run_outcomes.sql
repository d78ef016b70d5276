WITH lines AS (
  SELECT log_id, line_no,
         CASE WHEN regexp_matches(line, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d,\d{3} - [A-Z]+ - ')
               AND NOT starts_with(line, '0000')
              THEN try_strptime(line[1:23], '%Y-%m-%d %H:%M:%S,%g')::TIMESTAMP END AS logged_at,
         regexp_extract(line, '^.{23} - ([A-Z]+) - ', 1) AS level,
         regexp_extract(line, '(?s)^.{23} - [A-Z]+ - (.*)', 1) AS message
  FROM log_lines
), numbered AS (
  SELECT *, count(*) FILTER (starts_with(message, 'STARTING: ')) OVER (PARTITION BY log_id ORDER BY line_no) AS run
  FROM lines WHERE logged_at IS NOT NULL
)
SELECT log_id, min(line_no) AS line_no, arg_min(message[11:], line_no) AS input_file,
       arg_min(logged_at, line_no) AS started_at, arg_max(logged_at, line_no) AS ended_at,
       CASE WHEN bool_or(level IN ('ERROR', 'CRITICAL')) THEN 'failed'
            WHEN bool_or(starts_with(message, 'ABORTING: ')) THEN 'skipped'
            WHEN bool_or(message = 'SUCCESS: archive') THEN 'completed'
            ELSE 'unfinished' END AS outcome,
       arg_min(split_part(message[10:], ' ', 1), line_no) FILTER (starts_with(message, 'FAILURE: ')) AS failed_step
FROM numbered WHERE run > 0 GROUP BY log_id, run
