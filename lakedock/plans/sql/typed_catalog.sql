WITH stripped AS (
  SELECT source, file_name, product_id,
         nullif(regexp_replace(size, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS size_text,
         nullif(regexp_replace(price, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS price_text
  FROM catalog_rows WHERE image IS NOT NULL
), judged AS (
  SELECT *, regexp_full_match(size_text, '[0-9]{1,9}') AS size_ok,
         regexp_full_match(price_text, '[0-9]{1,10}(\.[0-9]{1,2})?') AS price_ok
  FROM stripped
)
SELECT source, file_name, product_id,
       CASE WHEN size_ok THEN try_cast(size_text AS INTEGER) END AS size,
       CASE WHEN price_ok THEN try_cast(price_text AS DECIMAL(12, 2)) END AS price,
       nullif(concat_ws(',', CASE WHEN NOT size_ok THEN 'size' END, CASE WHEN NOT price_ok THEN 'price' END), '') AS errors
FROM judged
