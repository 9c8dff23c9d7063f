-- Distinct raw genders recoded to M, F or U.
WITH d AS (SELECT DISTINCT gender AS raw_gender FROM shop_customers)
SELECT raw_gender,
  CASE upper(trim(raw_gender, ' ')) WHEN 'MALE' THEN 'M' WHEN 'FEMALE' THEN 'F' ELSE 'U' END AS gender
FROM d
