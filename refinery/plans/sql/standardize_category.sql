-- Distinct raw categories: trimmed of spaces, upper-cased, three synonyms mapped.
WITH d AS (SELECT DISTINCT category AS raw_category FROM shop_orders),
u AS (SELECT raw_category, upper(trim(raw_category, ' ')) AS c FROM d)
SELECT raw_category,
  CASE c WHEN 'ELECTRONIC' THEN 'ELECTRONICS' WHEN 'HOME AND LIVING' THEN 'HOME & LIVING'
         WHEN 'FASHION' THEN 'CLOTHING' ELSE c END AS category
FROM u
