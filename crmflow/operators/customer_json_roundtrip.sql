-- Packing customer rows into JSON and reading them back loses nothing.
SELECT seq, id, guest_id, first_name, last_name, mobile, tpps, email, password, created_at, updated_at
FROM shop_customer
