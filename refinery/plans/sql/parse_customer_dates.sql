-- Distinct raw customer date texts (birth and registration), parsed after trimming spaces.
WITH d AS (
  SELECT date_of_birth AS raw_date FROM shop_customers
  UNION SELECT registration_date FROM shop_customers),
t AS (SELECT raw_date, trim(raw_date, ' ') AS s FROM d),
p AS (
  SELECT raw_date,
    CAST(COALESCE(
      CASE WHEN regexp_full_match(s, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(s, '%Y/%m/%d') END,
      CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(s, '%Y-%m-%d') END,
      CASE WHEN regexp_full_match(s, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(s, '%d-%m-%Y') END,
      CASE WHEN regexp_full_match(s, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(s, '%d/%m/%Y') END
    ) AS DATE) AS d
  FROM t)
SELECT raw_date, CASE WHEN year(d) >= 1 THEN d END AS "date" FROM p
