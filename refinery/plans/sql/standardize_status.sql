-- Distinct raw statuses mapped to ACTIVE, INACTIVE or UNKNOWN.
WITH d AS (SELECT DISTINCT status AS raw_status FROM shop_customers)
SELECT raw_status,
  CASE WHEN upper(trim(raw_status, ' ')) IN ('ACTIVE', 'INACTIVE') THEN upper(trim(raw_status, ' ')) ELSE 'UNKNOWN' END AS status
FROM d
