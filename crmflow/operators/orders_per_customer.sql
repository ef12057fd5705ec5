-- Distinct orders per profile, guest orders placed through aliases.
WITH orders AS (
  SELECT DISTINCT id, customer_id, guest_id FROM shop_order
),
aliases AS (
  SELECT guest_id, 'uid' || CAST(arg_max(id, seq) AS VARCHAR) AS alias_key
  FROM shop_customer
  WHERE id IS NOT NULL AND id <> 0 AND guest_id IS NOT NULL AND guest_id <> 0
  GROUP BY guest_id
),
profiles AS (
  SELECT DISTINCT profile_key FROM (
    SELECT CASE WHEN id IS NOT NULL AND id <> 0 THEN 'uid' || CAST(id AS VARCHAR)
                WHEN guest_id IS NOT NULL AND guest_id <> 0 THEN 'gid' || CAST(guest_id AS VARCHAR) END AS profile_key
    FROM shop_customer) k
  WHERE profile_key IS NOT NULL
),
resolved AS (
  SELECT o.id,
    CASE WHEN o.customer_id IS NOT NULL AND o.customer_id <> 0 THEN 'uid' || CAST(o.customer_id AS VARCHAR)
         WHEN o.guest_id IS NOT NULL AND o.guest_id <> 0 THEN coalesce(a.alias_key, 'gid' || CAST(o.guest_id AS VARCHAR))
    END AS profile_key
  FROM orders o LEFT JOIN aliases a ON a.guest_id = o.guest_id
),
lines AS (
  SELECT r.profile_key, r.id, d.project_id, d.project_slug
  FROM resolved r LEFT JOIN order_detail d ON d.id = r.id
  WHERE r.profile_key IS NOT NULL
),
cats AS (
  SELECT DISTINCT b.project_id, c.slug
  FROM project_to_category b LEFT JOIN category c ON c.id = b.category_id
),
cat_lines AS (
  SELECT l.profile_key, c.slug FROM lines l LEFT JOIN cats c ON c.project_id = l.project_id
),
agg_p AS (
  SELECT profile_key, count(DISTINCT id) AS num_orders,
    coalesce(list_sort(list(DISTINCT project_slug) FILTER (WHERE project_slug IS NOT NULL)), []) AS s,
    bool_or(project_slug IS NULL) AS has_null
  FROM lines GROUP BY profile_key
),
agg_c AS (
  SELECT profile_key,
    coalesce(list_sort(list(DISTINCT slug) FILTER (WHERE slug IS NOT NULL)), []) AS s,
    bool_or(slug IS NULL) AS has_null
  FROM cat_lines GROUP BY profile_key
)
SELECT p.profile_key, CAST(coalesce(agg_p.num_orders, 0) AS BIGINT) AS num_orders
FROM profiles p
LEFT JOIN agg_p ON agg_p.profile_key = p.profile_key
