-- Orders with their promoter's raw username; orders without a known promoter are left out.
SELECT o.customer_id, o.guest_id, o.status, o.deleted_at, p.username AS promoter_username, o.id AS order_id, o.payment
FROM shop_order o, promoter p
WHERE o.promoter_id = p.id
