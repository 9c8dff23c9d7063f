-- Most frequent name (in its most frequent spelling) and category per product id.
WITH u AS (
  SELECT product_id, nullif(trim(product_name, ' '), '') AS s, upper(trim(category, ' ')) AS c
  FROM shop_orders WHERE product_id IS NOT NULL),
r AS (
  SELECT product_id, s, nullif(CASE c WHEN 'ELECTRONIC' THEN 'ELECTRONICS' WHEN 'HOME AND LIVING' THEN 'HOME & LIVING'
         WHEN 'FASHION' THEN 'CLOTHING' ELSE c END, '') AS c
  FROM u),
spelling AS (SELECT product_id, lower(s) AS t, s, count(*) AS n FROM r WHERE s IS NOT NULL GROUP BY ALL),
name AS (SELECT product_id, t, sum(n) AS n FROM spelling GROUP BY ALL),
best AS (SELECT product_id, t FROM name QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY n DESC, t) = 1),
named AS (
  SELECT product_id, s FROM spelling JOIN best USING (product_id, t)
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY n DESC, s) = 1),
kind AS (
  SELECT product_id, c FROM (SELECT product_id, c, count(*) AS n FROM r WHERE c IS NOT NULL GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY n DESC, c) = 1)
SELECT product_id, s AS product_name, c AS category
FROM (SELECT DISTINCT product_id FROM r) LEFT JOIN named USING (product_id) LEFT JOIN kind USING (product_id)
