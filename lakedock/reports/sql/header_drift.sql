WITH lines AS (
  SELECT *, regexp_replace(regexp_replace(header, '^\x{FEFF}', ''), '\r$', '') AS line FROM deliveries
), fields AS (
  SELECT *, regexp_extract_all(',' || line, '(?s),("(?:[^"\\]|\\.?)*(?:"[^,]*)?|[^,]*)', 1) AS fields FROM lines
), headers AS (
  SELECT *, CASE WHEN regexp_matches(line, '[^\x00-\x20]') THEN [
    lower(CASE WHEN regexp_full_match(f, '(?s)"(?:[^"\\]|\\.)*["\\]?')
               THEN regexp_replace(regexp_extract(f, '(?s)^"((?:[^"\\]|\\.?)*)', 1), '\\(["\\])', '\1', 'g')
               ELSE f END)
    FOR f IN fields] END AS names
  FROM fields
), named AS (
  SELECT delivery_id, source, arrived_at, [n FOR n IN names IF n <> ''] AS now FROM headers WHERE names IS NOT NULL
), paired AS (
  SELECT *, lag(delivery_id) OVER w AS previous_id, lag(now) OVER w AS before
  FROM named WINDOW w AS (PARTITION BY source ORDER BY arrived_at, delivery_id)
)
SELECT delivery_id, source, previous_id,
       nullif(array_to_string(list_sort(list_distinct([n FOR n IN now IF n NOT IN before])), ','), '') AS added,
       nullif(array_to_string(list_sort(list_distinct([n FOR n IN before IF n NOT IN now])), ','), '') AS removed
FROM paired WHERE now <> before
