-- Project pairs (a < b) bought by at least five common placed profiles.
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
pp AS (
  SELECT DISTINCT p.profile_key, d.project_id FROM order_detail d JOIN placed p ON p.id = d.id
  WHERE d.project_id IS NOT NULL
)
SELECT x.project_id AS project_a, y.project_id AS project_b, count(*) AS buyers
FROM pp x JOIN pp y ON x.profile_key = y.profile_key AND x.project_id < y.project_id
GROUP BY 1, 2 HAVING count(*) >= 5
