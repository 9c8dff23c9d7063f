-- Distinct raw order date texts with the day of the first matching format, and its parts.
WITH d AS (SELECT DISTINCT order_date AS raw_order_date FROM shop_orders),
p AS (
  SELECT raw_order_date,
    CAST(COALESCE(
      CASE WHEN regexp_full_match(raw_order_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(raw_order_date, '%Y/%m/%d') END,
      CASE WHEN regexp_full_match(raw_order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(raw_order_date, '%Y-%m-%d') END,
      CASE WHEN regexp_full_match(raw_order_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(raw_order_date, '%d-%m-%Y') END,
      CASE WHEN regexp_full_match(raw_order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(raw_order_date, '%d/%m/%Y') END
    ) AS DATE) AS d
  FROM d)
SELECT raw_order_date,
  CASE WHEN year(d) >= 1 THEN d END AS order_date,
  CAST(CASE WHEN year(d) >= 1 THEN year(d) END AS INTEGER) AS "Year",
  CAST(CASE WHEN year(d) >= 1 THEN month(d) END AS INTEGER) AS "Month",
  CAST(CASE WHEN year(d) >= 1 THEN day(d) END AS INTEGER) AS "Day"
FROM p
