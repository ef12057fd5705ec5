-- Each profile's orders, cut where one comes 24 hours or more after the one before.
WITH orders AS (
  SELECT DISTINCT id, customer_id, guest_id, created_at, status, payment FROM shop_order
),
aliases AS (
  SELECT guest_id, 'uid' || CAST(arg_max(id, seq) AS VARCHAR) AS alias_key
  FROM shop_customer WHERE id <> 0 AND guest_id <> 0 GROUP BY guest_id
),
keyed AS (
  SELECT o.*, CASE WHEN o.customer_id <> 0 THEN 'uid' || CAST(o.customer_id AS VARCHAR)
                   WHEN o.guest_id <> 0 THEN coalesce(a.alias_key, 'gid' || CAST(o.guest_id AS VARCHAR)) END AS profile_key
  FROM orders o LEFT JOIN aliases a ON a.guest_id = o.guest_id
),
marked AS (
  SELECT *, CASE WHEN created_at - lag(created_at) OVER line < INTERVAL 24 HOUR THEN 0 ELSE 1 END AS is_new
  FROM keyed WHERE profile_key IS NOT NULL WINDOW line AS (PARTITION BY profile_key ORDER BY created_at, id)
),
numbered AS (
  SELECT *, sum(is_new) OVER (PARTITION BY profile_key ORDER BY created_at, id ROWS UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT profile_key, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS orders,
  CAST(coalesce(sum(payment) FILTER (WHERE status IN ('paid', 'delivered', 'completed')), 0) AS DECIMAL(28, 2)) AS payable_amount
FROM numbered GROUP BY profile_key, session
