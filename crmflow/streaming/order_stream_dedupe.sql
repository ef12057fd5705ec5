-- Each order id once with its columns (copies are identical).
SELECT DISTINCT id, customer_id, guest_id, status, deleted_at, promoter_id, payment, created_at, updated_at
FROM shop_order
