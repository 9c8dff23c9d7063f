-- Per delivered order file: rows, rows with a readable order day, and rows arriving more than 7 days late.
WITH p AS (
  SELECT extract_file, received_at,
    CAST(COALESCE(
      CASE WHEN regexp_full_match(order_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(order_date, '%Y/%m/%d') END,
      CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_date, '%Y-%m-%d') END,
      CASE WHEN regexp_full_match(order_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(order_date, '%d-%m-%Y') END,
      CASE WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(order_date, '%d/%m/%Y') END
    ) AS DATE) AS d0
  FROM shop_orders),
q AS (SELECT extract_file, received_at, CASE WHEN year(d0) >= 1 THEN d0 END AS d FROM p),
f AS (
  SELECT extract_file, MAX(received_at) AS received_at, COUNT(*) AS "rows", COUNT(d) AS dated_rows,
    COUNT(CASE WHEN date_diff('day', d, CAST(received_at AS DATE)) > 7 THEN 1 END) AS late_rows
  FROM q GROUP BY extract_file)
SELECT extract_file, received_at, "rows", dated_rows, late_rows,
  CASE WHEN dated_rows > 0 THEN CAST(late_rows AS DOUBLE) / dated_rows END AS late_share
FROM f
