-- Orders, returned or cancelled orders and the return rate per product id of silver orders.
WITH so AS (
WITH r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY
      order_date ASC NULLS FIRST, customer_id ASC NULLS FIRST, product_id ASC NULLS FIRST,
      product_name ASC NULLS FIRST, category ASC NULLS FIRST, quantity ASC NULLS FIRST,
      unit_price ASC NULLS FIRST, discount ASC NULLS FIRST, total_amount ASC NULLS FIRST,
      payment_method ASC NULLS FIRST, store_location ASC NULLS FIRST, order_status ASC NULLS FIRST,
      received_at ASC NULLS FIRST) AS rn
  FROM shop_orders),
k AS (
  SELECT *,
    CASE WHEN regexp_full_match(quantity, '\s*[+-]?[0-9]+\s*')
         THEN TRY_CAST(trim(quantity, E' \t\n\r\f') AS INTEGER) END AS q,
    CASE WHEN discount IS NULL THEN '0' WHEN discount IN ('ten', '10%') THEN '0.1'
         WHEN discount = '5%' THEN '0' ELSE discount END AS disc,
    upper(trim(category, ' ')) AS cat,
    CAST(COALESCE(
      CASE WHEN regexp_full_match(order_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(order_date, '%Y/%m/%d') END,
      CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_date, '%Y-%m-%d') END,
      CASE WHEN regexp_full_match(order_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(order_date, '%d-%m-%Y') END,
      CASE WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(order_date, '%d/%m/%Y') END
    ) AS DATE) AS d
  FROM r WHERE rn = 1),
v AS (
  SELECT *,
    CASE WHEN regexp_full_match(unit_price, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
         THEN TRY_CAST(trim(unit_price, E' \t\n\r\f') AS DECIMAL(10,2)) END AS price,
    CASE WHEN regexp_full_match(disc, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
         THEN TRY_CAST(trim(disc, E' \t\n\r\f') AS DOUBLE) END AS disc_value
  FROM k WHERE q >= 0)
SELECT order_id, CASE WHEN year(d) >= 1 THEN d END AS order_date, customer_id, product_id, product_name,
  CASE cat WHEN 'ELECTRONIC' THEN 'ELECTRONICS' WHEN 'HOME AND LIVING' THEN 'HOME & LIVING'
           WHEN 'FASHION' THEN 'CLOTHING' ELSE cat END AS category,
  quantity, price AS unit_price, disc AS discount,
  CAST(q * price AS DOUBLE) * (1.0 - disc_value) AS total_amount,
  payment_method, store_location, order_status, received_at
FROM v
),
g AS (
  SELECT product_id, COUNT(order_id) AS orders,
    COUNT(CASE WHEN upper(trim(order_status, ' ')) IN ('RETURNED', 'CANCELLED') AND order_id IS NOT NULL THEN 1 END) AS returned
  FROM so GROUP BY product_id)
SELECT product_id, orders, returned, CASE WHEN orders > 0 THEN CAST(returned AS DOUBLE) / orders END AS return_rate
FROM g
