-- Every day from a feed's first to its last order file, less the days that have one.
WITH f AS (
  SELECT DISTINCT substr(extract_file, 1, 7) AS feed,
    TRY_CAST(substr(extract_file, 16, 4) || '-' || substr(extract_file, 20, 2) || '-' || substr(extract_file, 22, 2) AS DATE) AS d
  FROM shop_orders WHERE regexp_full_match(extract_file, 'feed[0-9]{3}/orders_[0-9]{8}\.csv')),
days AS (
  SELECT feed, CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS missing_date
  FROM f WHERE d IS NOT NULL GROUP BY feed)
SELECT feed, missing_date FROM days ANTI JOIN f ON f.feed = days.feed AND f.d = days.missing_date
