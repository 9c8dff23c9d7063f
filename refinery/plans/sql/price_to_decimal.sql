-- Distinct raw unit prices read as decimal(10,2), NULL where they do not read.
WITH d AS (SELECT DISTINCT unit_price AS raw_unit_price FROM shop_orders)
SELECT raw_unit_price,
  CASE WHEN regexp_full_match(raw_unit_price, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
       THEN TRY_CAST(trim(raw_unit_price, E' \t\n\r\f') AS DECIMAL(10,2)) END AS unit_price
FROM d
