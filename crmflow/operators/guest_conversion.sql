-- Per claimed guest id: orders as guest and as the registered customer, with first times.
WITH orders AS (SELECT DISTINCT id, customer_id, guest_id, created_at FROM shop_order),
aliases AS (
  SELECT guest_id, arg_max(id, seq) AS cid
  FROM shop_customer WHERE id IS NOT NULL AND id <> 0 AND guest_id IS NOT NULL AND guest_id <> 0
  GROUP BY guest_id
)
SELECT a.guest_id, 'uid' || CAST(a.cid AS VARCHAR) AS alias_key,
  (SELECT count(*) FROM orders o WHERE (o.customer_id IS NULL OR o.customer_id = 0) AND o.guest_id = a.guest_id) AS guest_orders,
  (SELECT count(*) FROM orders o WHERE o.customer_id = a.cid) AS registered_orders,
  (SELECT min(created_at) FROM orders o WHERE (o.customer_id IS NULL OR o.customer_id = 0) AND o.guest_id = a.guest_id) AS first_guest_order_at,
  (SELECT min(created_at) FROM orders o WHERE o.customer_id = a.cid) AS first_registered_order_at
FROM aliases a
