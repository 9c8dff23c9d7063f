-- Every raw category text with its row count.
SELECT category, COUNT(*) AS "rows" FROM shop_orders GROUP BY category
