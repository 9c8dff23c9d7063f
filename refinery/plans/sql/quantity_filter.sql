-- Order rows whose quantity is a non-negative whole number, with its value.
WITH q AS (
  SELECT order_id, quantity,
    CASE WHEN regexp_full_match(quantity, '\s*[+-]?[0-9]+\s*')
         THEN TRY_CAST(trim(quantity, E' \t\n\r\f') AS INTEGER) END AS quantity_value
  FROM shop_orders)
SELECT order_id, quantity, quantity_value FROM q WHERE quantity_value >= 0
