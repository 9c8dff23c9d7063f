-- Each landed file's header against the expected column names, in order.
SELECT file_name, line AS header,
  COALESCE(CASE
    WHEN file_name LIKE '%/orders\_%' ESCAPE '\' THEN list_transform(string_split(line, ','), lambda x: lower(trim(x, ' '))) =
      ['order_id','order_date','customer_id','product_id','product_name','category','quantity','unit_price','discount','total_amount','payment_method','store_location','order_status']
    WHEN file_name LIKE '%/customers\_%' ESCAPE '\' THEN list_transform(string_split(line, ','), lambda x: lower(trim(x, ' '))) =
      ['customer_id','customer_name','email','phone','gender','date_of_birth','city','state','registration_date','loyalty_points','status']
    ELSE FALSE END, FALSE) AS header_matches
FROM extract_lines WHERE line_no = 1
