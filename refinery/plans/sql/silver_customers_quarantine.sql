-- Raw customer rows that silver drops: every trimmed row but the kept latest one per id (superseded),
-- and the kept row when its e-mail is not valid (invalid_email).
WITH t AS (
  SELECT trim(customer_id, ' ') AS customer_id, trim(customer_name, ' ') AS customer_name,
    trim(email, ' ') AS email, trim(phone, ' ') AS phone, trim(gender, ' ') AS gender,
    trim(date_of_birth, ' ') AS date_of_birth, trim(city, ' ') AS city, trim(state, ' ') AS state,
    trim(registration_date, ' ') AS registration_date, trim(loyalty_points, ' ') AS loyalty_points,
    trim(status, ' ') AS status, received_at, extract_file
  FROM shop_customers),
r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY received_at DESC NULLS LAST,
      customer_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST, gender DESC NULLS LAST,
      date_of_birth DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST,
      registration_date DESC NULLS LAST, loyalty_points DESC NULLS LAST, status DESC NULLS LAST,
      extract_file DESC NULLS LAST) AS rn
  FROM t)
SELECT customer_id, extract_file, received_at, email,
  CASE WHEN rn > 1 THEN 'superseded' ELSE 'invalid_email' END AS reason
FROM r
WHERE rn > 1 OR NOT COALESCE(regexp_full_match(email, '[A-Za-z0-9+_.-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?'), FALSE)
