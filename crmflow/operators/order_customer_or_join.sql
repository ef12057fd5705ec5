-- Orders left-joined to customers on equal guest id or equal customer id.
SELECT o.id AS order_id, o.customer_id, o.guest_id, c.seq AS customer_seq
FROM shop_order o
LEFT JOIN shop_customer c ON c.guest_id = o.guest_id OR c.id = o.customer_id
