-- Current state per registered customer id: the row with the largest seq.
SELECT seq, id, guest_id, first_name, last_name, mobile, tpps, email, password, created_at, updated_at
FROM shop_customer
WHERE id IS NOT NULL AND id <> 0
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
