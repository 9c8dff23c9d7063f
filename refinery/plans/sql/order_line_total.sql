-- Every order row's total recomputed from quantity, price and repaired discount.
WITH v AS (
  SELECT order_id,
    CASE WHEN regexp_full_match(quantity, '\s*[+-]?[0-9]+\s*')
         THEN TRY_CAST(trim(quantity, E' \t\n\r\f') AS INTEGER) END AS quantity_value,
    CASE WHEN regexp_full_match(unit_price, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
         THEN TRY_CAST(trim(unit_price, E' \t\n\r\f') AS DECIMAL(10,2)) END AS unit_price,
    CASE WHEN discount IS NULL THEN '0' WHEN discount IN ('ten', '10%') THEN '0.1'
         WHEN discount = '5%' THEN '0' ELSE discount END AS d
  FROM shop_orders),
w AS (
  SELECT order_id, quantity_value, unit_price,
    CASE WHEN regexp_full_match(d, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
         THEN TRY_CAST(trim(d, E' \t\n\r\f') AS DOUBLE) END AS discount_value
  FROM v)
SELECT order_id, quantity_value, unit_price, discount_value,
  CAST(quantity_value * unit_price AS DOUBLE) * (1.0 - discount_value) AS total_amount
FROM w
