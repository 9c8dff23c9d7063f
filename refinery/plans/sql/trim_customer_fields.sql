-- Every customer row with spaces trimmed off each text field.
SELECT trim(customer_id, ' ') AS customer_id, trim(customer_name, ' ') AS customer_name,
  trim(email, ' ') AS email, trim(phone, ' ') AS phone, trim(gender, ' ') AS gender,
  trim(date_of_birth, ' ') AS date_of_birth, trim(city, ' ') AS city, trim(state, ' ') AS state,
  trim(registration_date, ' ') AS registration_date, trim(loyalty_points, ' ') AS loyalty_points,
  trim(status, ' ') AS status, received_at
FROM shop_customers
