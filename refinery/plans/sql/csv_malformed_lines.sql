-- Record lines whose field count (commas outside quotes, plus one) differs from the file's schema.
WITH r AS (
  SELECT file_name, CAST(line_no AS INTEGER) AS line_no,
    regexp_replace(line, '"[^"]*("|$)', '', 'g') AS outside,
    CASE WHEN file_name LIKE '%/orders\_%' ESCAPE '\' THEN 13
         WHEN file_name LIKE '%/customers\_%' ESCAPE '\' THEN 11 END AS expected
  FROM extract_lines WHERE line_no > 1 AND regexp_matches(line, '[^\x00-\x20]')),
c AS (SELECT file_name, line_no, CAST(length(outside) - length(replace(outside, ',', '')) + 1 AS INTEGER) AS fields, expected FROM r)
SELECT file_name, line_no, fields, expected FROM c WHERE expected IS NOT NULL AND fields <> expected
