-- The order columns the status roll-up needs, every row kept.
SELECT customer_id, guest_id, status, promoter_id, payment, id FROM shop_order
