-- Order key counts before and after keeping one row per order_id.
SELECT COUNT(*) AS "rows", COUNT(order_id) AS ids, COUNT(DISTINCT order_id) AS distinct_ids,
  COUNT(DISTINCT order_id) + MAX(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) AS rows_after,
  COUNT(DISTINCT order_id) AS ids_after, COUNT(DISTINCT order_id) AS distinct_ids_after
FROM shop_orders
