-- Customer rows flagged where they cannot become profiles or carry broken login JSON.
SELECT *,
  CASE WHEN coalesce(id, 0) = 0 AND coalesce(guest_id, 0) = 0 THEN 'no_key'
       WHEN tpps IS NOT NULL AND NOT json_valid(tpps) THEN 'bad_tpps'
       WHEN tpps IS NOT NULL AND json_type(CASE WHEN json_valid(tpps) THEN tpps ELSE '{}' END) NOT IN ('OBJECT', 'NULL') THEN 'bad_tpps'
  END AS problem
FROM shop_customer
