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
)
SELECT delivery_id, source, file_name,
       CASE WHEN names IS NULL THEN 'empty'
            WHEN NOT list_contains(names, 'image') THEN 'no_image'
            WHEN len([n FOR n IN names IF n = 'image']) > 1 THEN 'ambiguous_image'
            WHEN names = ['product_id', 'name', 'brand', 'category', 'size', 'price', 'image'] THEN 'standard'
            ELSE 'nonstandard' END AS verdict,
       coalesce(len(names), 0)::INTEGER AS n_columns,
       nullif(array_to_string([
         c FOR c IN ['product_id', 'name', 'brand', 'category', 'size', 'price', 'image'] IF NOT list_contains(names, c)
       ], ','), '') AS missing
FROM headers
