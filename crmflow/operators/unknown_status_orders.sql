-- Distinct orders per status outside the shop's list, NULL as one group.
SELECT status, count(DISTINCT id) AS orders
FROM shop_order
WHERE status IS NULL OR status NOT IN ('pending', 'paid', 'waiting_for_delivery', 'waiting_for_delivery_unpaid',
  'delivered', 'waiting_for_pickup', 'waiting_for_pickup_unpaid', 'completed', 'closed', 'refund_pending',
  'refunded', 'refund_failed', 'drawing')
GROUP BY status
