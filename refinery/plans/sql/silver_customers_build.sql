-- Silver customers: the latest trimmed row per id (ties to the greatest row, NULLs last), standardised,
-- kept only when its e-mail is valid.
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
  FROM t),
l AS (
  SELECT *,
    regexp_full_match(email, '[A-Za-z0-9+_.-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?') AS email_valid,
    CAST(COALESCE(
      CASE WHEN regexp_full_match(date_of_birth, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(date_of_birth, '%Y/%m/%d') END,
      CASE WHEN regexp_full_match(date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%Y-%m-%d') END,
      CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(date_of_birth, '%d-%m-%Y') END,
      CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(date_of_birth, '%d/%m/%Y') END
    ) AS DATE) AS dob,
    CAST(COALESCE(
      CASE WHEN regexp_full_match(registration_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(registration_date, '%Y/%m/%d') END,
      CASE WHEN regexp_full_match(registration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(registration_date, '%Y-%m-%d') END,
      CASE WHEN regexp_full_match(registration_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(registration_date, '%d-%m-%Y') END,
      CASE WHEN regexp_full_match(registration_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(registration_date, '%d/%m/%Y') END
    ) AS DATE) AS reg
  FROM r WHERE rn = 1)
SELECT customer_id, customer_name, email, phone,
  CASE upper(trim(gender, ' ')) WHEN 'MALE' THEN 'M' WHEN 'FEMALE' THEN 'F' ELSE 'U' END AS gender,
  city, state,
  TRY_CAST(regexp_replace(loyalty_points, '[^0-9]', '', 'g') AS INTEGER) AS loyalty_points,
  CASE WHEN upper(trim(status, ' ')) IN ('ACTIVE', 'INACTIVE') THEN upper(trim(status, ' ')) ELSE 'UNKNOWN' END AS status,
  received_at, email_valid,
  CASE WHEN year(dob) >= 1 THEN dob END AS date_of_birth,
  CASE WHEN year(reg) >= 1 THEN reg END AS registration_date
FROM l WHERE email_valid
