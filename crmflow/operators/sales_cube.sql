-- Orders, amount and buyers by month, promoter and status with all subtotals.
WITH orders AS (
  SELECT DISTINCT id, customer_id, guest_id, created_at, status, payment, promoter_id FROM shop_order
),
aliases AS (
  SELECT guest_id, 'uid' || CAST(arg_max(id, seq) AS VARCHAR) AS alias_key
  FROM shop_customer WHERE id <> 0 AND guest_id <> 0 GROUP BY guest_id
),
keyed AS (
  SELECT CAST(date_trunc('month', o.created_at) AS DATE) AS month, o.promoter_id, o.status, o.payment,
    CASE WHEN o.customer_id <> 0 THEN 'uid' || CAST(o.customer_id AS VARCHAR)
         WHEN o.guest_id <> 0 THEN coalesce(a.alias_key, 'gid' || CAST(o.guest_id AS VARCHAR)) END AS profile_key
  FROM orders o LEFT JOIN aliases a ON a.guest_id = o.guest_id
)
SELECT month, promoter_id, status, grouping(month) = 0 AS by_month, grouping(promoter_id) = 0 AS by_promoter, grouping(status) = 0 AS by_status,
  count(*) AS orders, CAST(coalesce(sum(payment), 0) AS DECIMAL(28, 2)) AS amount, count(DISTINCT profile_key) AS buyers
FROM keyed GROUP BY CUBE (month, promoter_id, status)
