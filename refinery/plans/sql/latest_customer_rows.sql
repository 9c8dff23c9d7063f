-- The latest trimmed customer row per trimmed id; ties at the latest time go to the greatest row, NULLs last.
WITH t AS (
  SELECT trim(customer_id, ' ') AS customer_id, trim(customer_name, ' ') AS customer_name,
    trim(email, ' ') AS email, trim(phone, ' ') AS phone, trim(gender, ' ') AS gender,
    trim(date_of_birth, ' ') AS date_of_birth, trim(city, ' ') AS city, trim(state, ' ') AS state,
    trim(registration_date, ' ') AS registration_date, trim(loyalty_points, ' ') AS loyalty_points,
    trim(status, ' ') AS status, received_at
  FROM shop_customers),
r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY received_at DESC NULLS LAST,
      customer_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST, gender DESC NULLS LAST,
      date_of_birth DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST,
      registration_date DESC NULLS LAST, loyalty_points DESC NULLS LAST, status DESC NULLS LAST) AS rn
  FROM t)
SELECT customer_id, customer_name, email, phone, gender, date_of_birth, city, state, registration_date,
  loyalty_points, status, received_at
FROM r WHERE rn = 1
