WITH lines AS (
  SELECT log_id, line_no,
         CASE WHEN regexp_matches(line, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d,\d{3} - [A-Z]+ - ')
               AND NOT starts_with(line, '0000')
              THEN try_strptime(line[1:23], '%Y-%m-%d %H:%M:%S,%g')::TIMESTAMP END AS logged_at,
         regexp_extract(line, '^.{23} - ([A-Z]+) - ', 1) AS level,
         regexp_extract(line, '(?s)^.{23} - [A-Z]+ - (.*)', 1) AS message
  FROM log_lines
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY line_no) AS position,
         count(*) OVER (PARTITION BY log_id) AS n_lines
  FROM lines
)
SELECT log_id, line_no, logged_at, level, message,
       last_value(CASE WHEN starts_with(message, 'STARTING: ') THEN message[11:] END IGNORE NULLS) OVER w AS input_file,
       CASE WHEN message[1:9] IN ('SUCCESS: ', 'FAILURE: ') THEN split_part(message[10:], ' ', 1) END AS step,
       try_cast(regexp_extract(message, '^SUCCESS: [^ ]* (\d{1,18}) rows$', 1) AS BIGINT) AS n_rows,
       coalesce(lead(position) OVER w, n_lines + 1) - position - 1 AS n_trace_lines
FROM placed WHERE logged_at IS NOT NULL
WINDOW w AS (PARTITION BY log_id ORDER BY line_no)
