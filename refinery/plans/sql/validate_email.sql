-- Distinct raw e-mails: trimmed of spaces and checked against the address pattern
-- (one final line terminator allowed, as with a Java "$").
WITH d AS (SELECT DISTINCT email AS raw_email FROM shop_customers),
t AS (SELECT raw_email, trim(raw_email, ' ') AS email FROM d)
SELECT raw_email, email,
  regexp_full_match(email, '[A-Za-z0-9+_.-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?') AS email_valid
FROM t
