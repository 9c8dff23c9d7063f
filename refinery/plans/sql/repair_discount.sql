-- Distinct raw discounts: token repairs, then the repaired text read as a number.
WITH d AS (SELECT DISTINCT discount AS raw_discount FROM shop_orders),
r AS (
  SELECT raw_discount,
    CASE WHEN raw_discount IS NULL THEN '0' WHEN raw_discount IN ('ten', '10%') THEN '0.1'
         WHEN raw_discount = '5%' THEN '0' ELSE raw_discount END AS discount
  FROM d)
SELECT raw_discount, discount,
  CASE WHEN regexp_full_match(discount, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
       THEN TRY_CAST(trim(discount, E' \t\n\r\f') AS DOUBLE) END AS discount_value
FROM r
