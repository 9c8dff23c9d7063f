-- NULL, blank, placeholder and distinct counts of every raw text column.
WITH o AS (
  SELECT column_name, v FROM shop_orders UNPIVOT INCLUDE NULLS (v FOR column_name IN (
    order_id, order_date, customer_id, product_id, product_name, category, quantity,
    unit_price, discount, total_amount, payment_method, store_location, order_status))),
c AS (
  SELECT column_name, v FROM shop_customers UNPIVOT INCLUDE NULLS (v FOR column_name IN (
    customer_id, customer_name, email, phone, gender, date_of_birth, city, state,
    registration_date, loyalty_points, status))),
u AS (SELECT 'shop_orders' AS table_name, column_name, v FROM o UNION ALL SELECT 'shop_customers', column_name, v FROM c)
SELECT table_name, column_name, COUNT(*) AS "rows", COUNT(*) - COUNT(v) AS nulls,
  COUNT(CASE WHEN trim(v, ' ') = '' THEN 1 END) AS blanks,
  COUNT(CASE WHEN upper(trim(v, ' ')) IN ('NULL', 'N/A', 'NONE', 'UNKNOWN') THEN 1 END) AS null_words,
  COUNT(DISTINCT v) AS distinct_values
FROM u GROUP BY table_name, column_name
