-- Per profile, over the status roll-up's payable orders: exact sum, truncated sum, difference.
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
),
rows AS (
  SELECT p.profile_key, p.payment FROM placed p JOIN promoter pr ON pr.id = p.promoter_id
  WHERE p.status IN ('paid', 'delivered', 'completed') AND p.payment IS NOT NULL
)
SELECT profile_key, CAST(sum(payment) AS DECIMAL(28,2)) AS exact_total,
  sum(CAST(trunc(payment) AS BIGINT)) AS truncated_total,
  CAST(sum(payment) - sum(CAST(trunc(payment) AS BIGINT)) AS DECIMAL(28,2)) AS lost
FROM rows GROUP BY profile_key
