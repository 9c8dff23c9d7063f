-- Distinct raw loyalty points: digits kept, read as a 32-bit integer.
WITH d AS (SELECT DISTINCT loyalty_points AS raw_loyalty_points FROM shop_customers)
SELECT raw_loyalty_points,
  TRY_CAST(regexp_replace(raw_loyalty_points, '[^0-9]', '', 'g') AS INTEGER) AS loyalty_points
FROM d
