-- Sales enrichment with the order's customer id trimmed of spaces before matching.
WITH so AS (
WITH r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY
      order_date ASC NULLS FIRST, customer_id ASC NULLS FIRST, product_id ASC NULLS FIRST,
      product_name ASC NULLS FIRST, category ASC NULLS FIRST, quantity ASC NULLS FIRST,
      unit_price ASC NULLS FIRST, discount ASC NULLS FIRST, total_amount ASC NULLS FIRST,
      payment_method ASC NULLS FIRST, store_location ASC NULLS FIRST, order_status ASC NULLS FIRST,
      received_at ASC NULLS FIRST) AS rn
  FROM shop_orders),
k AS (
  SELECT *,
    CASE WHEN regexp_full_match(quantity, '\s*[+-]?[0-9]+\s*')
         THEN TRY_CAST(trim(quantity, E' \t\n\r\f') AS INTEGER) END AS q,
    CASE WHEN discount IS NULL THEN '0' WHEN discount IN ('ten', '10%') THEN '0.1'
         WHEN discount = '5%' THEN '0' ELSE discount END AS disc,
    upper(trim(category, ' ')) AS cat,
    CAST(COALESCE(
      CASE WHEN regexp_full_match(order_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(order_date, '%Y/%m/%d') END,
      CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_date, '%Y-%m-%d') END,
      CASE WHEN regexp_full_match(order_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(order_date, '%d-%m-%Y') END,
      CASE WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(order_date, '%d/%m/%Y') END
    ) AS DATE) AS d
  FROM r WHERE rn = 1),
v AS (
  SELECT *,
    CASE WHEN regexp_full_match(unit_price, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
         THEN TRY_CAST(trim(unit_price, E' \t\n\r\f') AS DECIMAL(10,2)) END AS price,
    CASE WHEN regexp_full_match(disc, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
         THEN TRY_CAST(trim(disc, E' \t\n\r\f') AS DOUBLE) END AS disc_value
  FROM k WHERE q >= 0)
SELECT order_id, CASE WHEN year(d) >= 1 THEN d END AS order_date, customer_id, product_id, product_name,
  CASE cat WHEN 'ELECTRONIC' THEN 'ELECTRONICS' WHEN 'HOME AND LIVING' THEN 'HOME & LIVING'
           WHEN 'FASHION' THEN 'CLOTHING' ELSE cat END AS category,
  quantity, price AS unit_price, disc AS discount,
  CAST(q * price AS DOUBLE) * (1.0 - disc_value) AS total_amount,
  payment_method, store_location, order_status, received_at
FROM v
),
sc AS (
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
)
SELECT o.order_id, o.order_date, trim(o.customer_id, ' ') AS customer_id, c.customer_name, o.product_id,
  o.product_name, o.category, o.quantity, o.unit_price, o.discount, o.total_amount, c.city, c.state, c.gender,
  c.loyalty_points, CAST(year(o.order_date) AS INTEGER) AS "Year", CAST(month(o.order_date) AS INTEGER) AS "Month",
  CAST(day(o.order_date) AS INTEGER) AS "Day"
FROM so o LEFT JOIN sc c ON trim(o.customer_id, ' ') = c.customer_id
