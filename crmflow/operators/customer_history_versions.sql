-- Every version of each registered customer with the seq range it was current for.
SELECT id,
       seq AS valid_from_seq,
       lead(seq) OVER (PARTITION BY id ORDER BY seq) AS valid_to_seq,
       lead(seq) OVER (PARTITION BY id ORDER BY seq) IS NULL AS is_current,
       CAST(row_number() OVER (PARTITION BY id ORDER BY seq) AS INTEGER) AS version,
       first_name, last_name, mobile, email
FROM shop_customer
WHERE id IS NOT NULL AND id <> 0
