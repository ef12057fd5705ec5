-- Customer rows whose login field is set but not a JSON object.
SELECT seq, tpps,
  CASE WHEN NOT json_valid(tpps) THEN 'unparsable' ELSE 'not_object' END AS problem
FROM shop_customer
WHERE tpps IS NOT NULL
  AND (NOT json_valid(tpps) OR json_type(CASE WHEN json_valid(tpps) THEN tpps ELSE '{}' END) <> 'OBJECT')
