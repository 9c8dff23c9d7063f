-- Distinct raw discounts read with any N% as N/100.
WITH d AS (SELECT DISTINCT discount AS raw_discount FROM shop_orders),
t AS (SELECT raw_discount, trim(raw_discount, ' ') AS s FROM d)
SELECT raw_discount,
  CASE WHEN raw_discount IS NULL THEN 0.0
       WHEN raw_discount = 'ten' THEN 0.1
       WHEN regexp_full_match(s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?%')
         THEN TRY_CAST(rtrim(s, '%') AS DOUBLE) / 100.0
       WHEN regexp_full_match(raw_discount, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
         THEN TRY_CAST(trim(raw_discount, E' \t\n\r\f') AS DOUBLE) END AS discount_value
FROM t
