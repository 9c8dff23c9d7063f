-- Product ids delivered under more than one product name.
SELECT product_id, COUNT(DISTINCT product_name) AS names, COUNT(*) AS "rows"
FROM shop_orders WHERE product_id IS NOT NULL
GROUP BY product_id HAVING COUNT(DISTINCT product_name) > 1
