-- Per project: distinct existing orders, those in a refund status, and their share.
WITH pairs AS (
  SELECT DISTINCT d.project_id, o.id, o.status
  FROM order_detail d JOIN (SELECT DISTINCT id, status FROM shop_order) o ON o.id = d.id
  WHERE d.project_id IS NOT NULL
)
SELECT project_id, count(*) AS orders,
  count(*) FILTER (WHERE status IN ('refund_pending', 'refunded', 'refund_failed')) AS refunds,
  count(*) FILTER (WHERE status IN ('refund_pending', 'refunded', 'refund_failed')) / count(*)::DOUBLE AS rate
FROM pairs GROUP BY project_id
