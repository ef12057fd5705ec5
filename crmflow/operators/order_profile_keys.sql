-- Every distinct order with the profile key it resolves to, and why it reaches no profile.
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
  SELECT DISTINCT
    CASE WHEN id IS NOT NULL AND id <> 0 THEN 'uid' || CAST(id AS VARCHAR)
         WHEN guest_id IS NOT NULL AND guest_id <> 0 THEN 'gid' || CAST(guest_id AS VARCHAR) END AS profile_key
  FROM shop_customer
),
resolved AS (
  SELECT o.id AS order_id,
    CASE WHEN o.customer_id IS NOT NULL AND o.customer_id <> 0 THEN 'uid' || CAST(o.customer_id AS VARCHAR)
         WHEN o.guest_id IS NOT NULL AND o.guest_id <> 0 THEN coalesce(a.alias_key, 'gid' || CAST(o.guest_id AS VARCHAR))
    END AS profile_key
  FROM orders o LEFT JOIN aliases a ON a.guest_id = o.guest_id
)
SELECT r.order_id, r.profile_key,
  CASE WHEN r.profile_key IS NULL THEN 'no_identity'
       WHEN p.profile_key IS NULL THEN 'unknown_profile' END AS reason
FROM resolved r LEFT JOIN profiles p ON p.profile_key = r.profile_key
