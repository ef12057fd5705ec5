-- Ordered category pairs with common buyers: both, confidence and lift.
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
pc AS (
  SELECT DISTINCT p.profile_key, b.category_id
  FROM order_detail d JOIN placed p ON p.id = d.id
  JOIN project_to_category b ON b.project_id = d.project_id
  JOIN category c ON c.id = b.category_id
),
buyers AS (SELECT category_id, count(*) AS n FROM pc GROUP BY 1),
total AS (SELECT count(DISTINCT profile_key) AS n FROM pc),
both_ AS (
  SELECT x.category_id AS category_a, y.category_id AS category_b, count(*) AS "both"
  FROM pc x JOIN pc y ON x.profile_key = y.profile_key AND x.category_id <> y.category_id
  GROUP BY 1, 2
)
SELECT category_a, category_b, "both",
  "both" / ba.n::DOUBLE AS confidence,
  ("both" / ba.n::DOUBLE) / (bb.n::DOUBLE / total.n) AS lift
FROM both_ JOIN buyers ba ON ba.category_id = category_a JOIN buyers bb ON bb.category_id = category_b, total
