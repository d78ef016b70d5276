WITH bodies AS (
  SELECT delivery_id, list(line ORDER BY line_no) AS body FROM delivery_lines GROUP BY delivery_id
)
SELECT delivery_id, source, file_name,
       first_value(delivery_id) OVER (PARTITION BY source, header, body ORDER BY arrived_at, delivery_id) AS original_id,
       len(body) AS n_lines
FROM deliveries JOIN bodies USING (delivery_id)
WHERE header IS NOT NULL
QUALIFY original_id <> delivery_id
