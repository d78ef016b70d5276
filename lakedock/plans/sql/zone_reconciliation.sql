SELECT source,
       count(*) AS n_raw,
       count(image) AS n_valid,
       count(*) - count(image) AS n_invalid,
       count(*) FILTER (list_bool_or([
         regexp_matches(value, '^$|^[\x00-\x20]|[\x00-\x20]$')
         FOR value IN [product_id, name, brand, category, size, price, image]
       ])) AS n_altered,
       count(*) FILTER (regexp_full_match(image, '[\x00-\x20]*')) AS n_image_lost
FROM catalog_rows
GROUP BY source
