WITH judged AS (
  SELECT source, file_name, product_id, image, regexp_replace(image, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS text,
         CASE WHEN text = '' THEN 'blank'
              WHEN regexp_full_match(text, '[Nn]([Uu][Ll][Ll]|[Oo][Nn][Ee]|/[Aa])') THEN 'null_word'
              WHEN NOT regexp_full_match(text, '[Hh][Tt][Tt][Pp][Ss]?://[^\x00-\x20]+') THEN 'not_url' END AS reason
  FROM catalog_rows
)
SELECT * EXCLUDE (text) FROM judged WHERE reason IS NOT NULL
