WITH split AS (
  SELECT *, regexp_replace(line, '\r$', '') AS text,
         regexp_extract_all(',' || text, '(?s),("(?:[^"\\]|\\.?)*(?:"[^,]*)?|[^,]*)', 1) AS fields
  FROM catalog_lines
  WHERE regexp_matches(line, '[^\x00-\x20]')
), judged AS (
  SELECT line_no, line, CASE
    WHEN regexp_matches(text, '[\r\n]') THEN 'line_break'
    WHEN list_bool_or([NOT regexp_full_match(f, '"(?:[^"\\]|\\.)*"') FOR f IN fields IF starts_with(f, '"')])
      THEN 'bad_quote'
    WHEN len(fields) < 7 THEN 'too_few_fields'
    WHEN len(fields) > 7 THEN 'too_many_fields'
    WHEN [regexp_replace(f, '^"(.*)"$', '\1') FOR f IN fields]
         = ['product_id', 'name', 'brand', 'category', 'size', 'price', 'image'] THEN 'repeated_header'
  END AS reason
  FROM split
)
SELECT * FROM judged WHERE reason IS NOT NULL
