-- Per project: lines, existing orders, distinct placed buyers, most used slug (ties: smallest).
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
d AS (SELECT * FROM order_detail WHERE project_id IS NOT NULL),
slug_counts AS (SELECT project_id, project_slug, count(*) AS n FROM d WHERE project_slug IS NOT NULL GROUP BY 1, 2),
slugs AS (SELECT project_id, arg_min(project_slug, (-n, project_slug)) AS slug FROM slug_counts GROUP BY 1)
SELECT d.project_id, s.slug, count(*) AS lines,
  count(DISTINCT CASE WHEN d.id IN (SELECT id FROM orders) THEN d.id END) AS orders,
  count(DISTINCT p.profile_key) AS buyers
FROM d LEFT JOIN (SELECT id, profile_key FROM placed) p ON p.id = d.id
LEFT JOIN slugs s ON s.project_id = d.project_id
GROUP BY d.project_id, s.slug
