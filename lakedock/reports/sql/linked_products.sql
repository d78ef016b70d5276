WITH RECURSIVE uses AS (
  SELECT DISTINCT product_id, image FROM catalog_rows WHERE product_id IS NOT NULL AND image IS NOT NULL
), kept AS (
  SELECT * FROM uses
  QUALIFY count(*) OVER (PARTITION BY image) <= 20 AND count(*) OVER (PARTITION BY product_id) <= 100
), links AS (
  SELECT DISTINCT x.product_id AS a, y.product_id AS b FROM kept x JOIN kept y USING (image)
  WHERE x.product_id <> y.product_id
), reachable(a, b) AS (
  SELECT a, b FROM links
  UNION
  SELECT reachable.a, links.b FROM reachable JOIN links ON reachable.b = links.a
)
SELECT a AS product_id, min(b) AS group_id, count(*) AS group_size FROM reachable GROUP BY a
