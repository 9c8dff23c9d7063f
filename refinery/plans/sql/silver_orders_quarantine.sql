-- Raw order rows that silver drops: every row but the kept one per order_id (duplicate), and the
-- kept row when its quantity is not a non-negative whole number (bad_quantity).
WITH r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY
      order_date ASC NULLS FIRST, customer_id ASC NULLS FIRST, product_id ASC NULLS FIRST,
      product_name ASC NULLS FIRST, category ASC NULLS FIRST, quantity ASC NULLS FIRST,
      unit_price ASC NULLS FIRST, discount ASC NULLS FIRST, total_amount ASC NULLS FIRST,
      payment_method ASC NULLS FIRST, store_location ASC NULLS FIRST, order_status ASC NULLS FIRST,
      received_at ASC NULLS FIRST, extract_file ASC NULLS FIRST) AS rn,
    CASE WHEN regexp_full_match(quantity, '\s*[+-]?[0-9]+\s*')
         THEN TRY_CAST(trim(quantity, E' \t\n\r\f') AS INTEGER) END AS q
  FROM shop_orders)
SELECT order_id, extract_file, received_at, quantity,
  CASE WHEN rn > 1 THEN 'duplicate' ELSE 'bad_quantity' END AS reason
FROM r WHERE rn > 1 OR NOT COALESCE(q >= 0, FALSE)
