-- One raw order row per order_id: the least row by the other fields in file order, NULLs first.
WITH r AS (
  SELECT order_id, order_date, customer_id, product_id, product_name, category, quantity, unit_price,
    discount, total_amount, payment_method, store_location, order_status,
    ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY
      order_date ASC NULLS FIRST, customer_id ASC NULLS FIRST, product_id ASC NULLS FIRST,
      product_name ASC NULLS FIRST, category ASC NULLS FIRST, quantity ASC NULLS FIRST,
      unit_price ASC NULLS FIRST, discount ASC NULLS FIRST, total_amount ASC NULLS FIRST,
      payment_method ASC NULLS FIRST, store_location ASC NULLS FIRST, order_status ASC NULLS FIRST) AS rn
  FROM shop_orders)
SELECT order_id, order_date, customer_id, product_id, product_name, category, quantity, unit_price,
  discount, total_amount, payment_method, store_location, order_status
FROM r WHERE rn = 1
