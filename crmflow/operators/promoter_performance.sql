-- Per promoter: distinct orders, payable orders, exact payable revenue, distinct placed buyers.
WITH orders AS (SELECT DISTINCT * FROM shop_order),
aliases AS (
  SELECT guest_id, 'uid' || CAST(arg_max(id, seq) AS VARCHAR) AS alias_key
  FROM shop_customer WHERE id IS NOT NULL AND id <> 0 AND guest_id IS NOT NULL AND guest_id <> 0
  GROUP BY guest_id
),
profiles AS (
  SELECT DISTINCT CASE WHEN id IS NOT NULL AND id <> 0 THEN 'uid' || CAST(id AS VARCHAR)
                       WHEN guest_id IS NOT NULL AND guest_id <> 0 THEN 'gid' || CAST(guest_id AS VARCHAR) END AS k
  FROM shop_customer
),
placed AS (
  SELECT * FROM (
    SELECT o.*,
      CASE WHEN o.customer_id IS NOT NULL AND o.customer_id <> 0 THEN 'uid' || CAST(o.customer_id AS VARCHAR)
           WHEN o.guest_id IS NOT NULL AND o.guest_id <> 0 THEN coalesce(a.alias_key, 'gid' || CAST(o.guest_id AS VARCHAR)) END AS profile_key
    FROM orders o LEFT JOIN aliases a ON a.guest_id = o.guest_id) r
  WHERE profile_key IN (SELECT k FROM profiles WHERE k IS NOT NULL)
)
SELECT pr.id AS promoter_id, pr.username,
  count(o.id) AS orders,
  count(o.id) FILTER (WHERE o.status IN ('paid', 'delivered', 'completed')) AS payable_orders,
  CAST(coalesce(sum(o.payment) FILTER (WHERE o.status IN ('paid', 'delivered', 'completed')), 0) AS DECIMAL(28,2)) AS revenue,
  count(DISTINCT p.profile_key) AS buyers
FROM promoter pr
LEFT JOIN (SELECT DISTINCT id, promoter_id, status, payment FROM orders) o ON o.promoter_id = pr.id
LEFT JOIN placed p ON p.id = o.id
GROUP BY pr.id, pr.username
