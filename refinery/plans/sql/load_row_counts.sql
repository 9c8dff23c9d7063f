-- Records a CSV load yields per landed file.
SELECT file_name,
  CASE WHEN file_name LIKE '%/orders\_%' ESCAPE '\' THEN 'orders'
       WHEN file_name LIKE '%/customers\_%' ESCAPE '\' THEN 'customers' END AS entity,
  COUNT(CASE WHEN line_no > 1 AND regexp_matches(line, '[^\x00-\x20]') THEN 1 END) AS records
FROM extract_lines GROUP BY file_name
