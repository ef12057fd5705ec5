-- Order ids extracted more than once, and whether all copies agree.
SELECT id, count(*) AS copies, count(DISTINCT (id, customer_id, guest_id, status, deleted_at, promoter_id, payment, created_at, updated_at)) = 1 AS identical
FROM shop_order GROUP BY id HAVING count(*) >= 2
