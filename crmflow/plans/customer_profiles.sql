-- Finished CRM profiles: base profile, purchase roll-up, status roll-up and rendered tag strings.
WITH base AS (
WITH keyed AS (
  SELECT *,
    CASE WHEN id IS NOT NULL AND id <> 0 THEN 'uid' || CAST(id AS VARCHAR)
         WHEN guest_id IS NOT NULL AND guest_id <> 0 THEN 'gid' || CAST(guest_id AS VARCHAR) END AS profile_key
  FROM shop_customer
),
latest AS (
  SELECT * FROM keyed WHERE profile_key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY profile_key ORDER BY seq DESC) = 1
),
parsed AS (
  SELECT *,
    CASE WHEN json_valid(tpps) THEN CASE WHEN json_type(tpps) = 'OBJECT' THEN json_keys(tpps) END END AS k,
    CASE WHEN json_valid(tpps) THEN CASE WHEN json_type(tpps) = 'OBJECT' THEN json_extract(tpps, '$.*') END END AS v
  FROM latest
),
flags AS (
  SELECT *,
    list_filter(list_transform(range(1, coalesce(len(k), 0) + 1), lambda i: CASE WHEN k[i] = 'wechat' THEN v[i] END), lambda x: x IS NOT NULL)[-1] AS wechat_v,
    list_filter(list_transform(range(1, coalesce(len(k), 0) + 1), lambda i: CASE WHEN k[i] = 'qq' THEN v[i] END), lambda x: x IS NOT NULL)[-1] AS qq_v
  FROM parsed
)
SELECT
  profile_key,
  id AS user_id,
  guest_id,
  CASE WHEN coalesce(first_name, '') <> '' AND coalesce(last_name, '') <> '' THEN first_name || ' ' || last_name
       WHEN coalesce(first_name, '') <> '' THEN first_name
       WHEN coalesce(last_name, '') <> '' THEN last_name
       ELSE '' END AS name,
  nullif(mobile, '') AS phone,
  email,
  CAST(NULL AS TIMESTAMP) AS created_at,
  updated_at,
  coalesce(guest_id > 0, false) AS is_from_guest,
  coalesce(NOT (CAST(wechat_v AS VARCHAR) IN ('null', 'false', '""') OR coalesce(TRY_CAST(CAST(wechat_v AS VARCHAR) AS DOUBLE) = 0, false)), false) AS is_oauth_wechat,
  coalesce(NOT (CAST(qq_v AS VARCHAR) IN ('null', 'false', '""') OR coalesce(TRY_CAST(CAST(qq_v AS VARCHAR) AS DOUBLE) = 0, false)), false) AS is_oauth_qq
FROM flags
),
purchase AS (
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
SELECT p.profile_key,
  CAST(coalesce(agg_p.num_orders, 0) AS BIGINT) AS num_orders,
  CASE WHEN agg_p.has_null THEN list_append(agg_p.s, NULL) ELSE coalesce(agg_p.s, []) END AS project_slugs,
  CASE WHEN agg_c.has_null THEN list_append(agg_c.s, NULL) ELSE coalesce(agg_c.s, []) END AS category_slugs
FROM profiles p
LEFT JOIN agg_p ON agg_p.profile_key = p.profile_key
LEFT JOIN agg_c ON agg_c.profile_key = p.profile_key
),
status AS (
WITH orders AS (
  SELECT DISTINCT * FROM shop_order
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
  SELECT o.*,
    CASE WHEN o.customer_id IS NOT NULL AND o.customer_id <> 0 THEN 'uid' || CAST(o.customer_id AS VARCHAR)
         WHEN o.guest_id IS NOT NULL AND o.guest_id <> 0 THEN coalesce(a.alias_key, 'gid' || CAST(o.guest_id AS VARCHAR))
    END AS profile_key
  FROM orders o LEFT JOIN aliases a ON a.guest_id = o.guest_id
),
rows AS (
  SELECT r.*, p.username,
    CASE WHEN r.status = 'pending' AND r.deleted_at IS NOT NULL THEN 'pending_deleted' ELSE r.status END AS b,
    coalesce(r.status IN ('paid', 'delivered', 'completed'), false) AS payable
  FROM resolved r JOIN promoter p ON p.id = r.promoter_id
  WHERE r.profile_key IS NOT NULL
),
agg AS (
  SELECT profile_key,
    count(*) FILTER (WHERE b = 'pending') AS status_num_pending,
    count(*) FILTER (WHERE b = 'pending_deleted') AS status_num_pending_deleted,
    count(*) FILTER (WHERE b = 'paid') AS status_num_paid,
    count(*) FILTER (WHERE b = 'waiting_for_delivery') AS status_num_waiting_for_delivery,
    count(*) FILTER (WHERE b = 'waiting_for_delivery_unpaid') AS status_num_waiting_for_delivery_unpaid,
    count(*) FILTER (WHERE b = 'delivered') AS status_num_delivered,
    count(*) FILTER (WHERE b = 'waiting_for_pickup') AS status_num_waiting_for_pickup,
    count(*) FILTER (WHERE b = 'waiting_for_pickup_unpaid') AS status_num_waiting_for_pickup_unpaid,
    count(*) FILTER (WHERE b = 'completed') AS status_num_completed,
    count(*) FILTER (WHERE b = 'closed') AS status_num_closed,
    count(*) FILTER (WHERE b = 'refund_pending') AS status_num_refund_pending,
    count(*) FILTER (WHERE b = 'refunded') AS status_num_refunded,
    count(*) FILTER (WHERE b = 'refund_failed') AS status_num_refund_failed,
    CASE WHEN count(*) FILTER (WHERE payable AND payment IS NULL) > 0 THEN NULL
         ELSE coalesce(sum(CAST(trunc(payment) AS BIGINT)) FILTER (WHERE payable), 0) END AS total_payment,
    coalesce(list_sort(list(DISTINCT lower(username)) FILTER (WHERE username IS NOT NULL)), []) AS promoters
  FROM rows GROUP BY profile_key
)
SELECT p.profile_key,
  CAST(coalesce(status_num_pending, 0) AS BIGINT) AS status_num_pending,
  CAST(coalesce(status_num_pending_deleted, 0) AS BIGINT) AS status_num_pending_deleted,
  CAST(coalesce(status_num_paid, 0) AS BIGINT) AS status_num_paid,
  CAST(coalesce(status_num_waiting_for_delivery, 0) AS BIGINT) AS status_num_waiting_for_delivery,
  CAST(coalesce(status_num_waiting_for_delivery_unpaid, 0) AS BIGINT) AS status_num_waiting_for_delivery_unpaid,
  CAST(coalesce(status_num_delivered, 0) AS BIGINT) AS status_num_delivered,
  CAST(coalesce(status_num_waiting_for_pickup, 0) AS BIGINT) AS status_num_waiting_for_pickup,
  CAST(coalesce(status_num_waiting_for_pickup_unpaid, 0) AS BIGINT) AS status_num_waiting_for_pickup_unpaid,
  CAST(coalesce(status_num_completed, 0) AS BIGINT) AS status_num_completed,
  CAST(coalesce(status_num_closed, 0) AS BIGINT) AS status_num_closed,
  CAST(coalesce(status_num_refund_pending, 0) AS BIGINT) AS status_num_refund_pending,
  CAST(coalesce(status_num_refunded, 0) AS BIGINT) AS status_num_refunded,
  CAST(coalesce(status_num_refund_failed, 0) AS BIGINT) AS status_num_refund_failed,
  CASE WHEN agg.profile_key IS NULL THEN 0 ELSE CAST(agg.total_payment AS BIGINT) END AS total_payment,
  coalesce(agg.promoters, []) AS promoters
FROM profiles p LEFT JOIN agg ON agg.profile_key = p.profile_key
)
SELECT b.profile_key, b.user_id, b.guest_id, b.name, b.phone, b.email, b.created_at, b.updated_at,
  b.is_from_guest, b.is_oauth_wechat, b.is_oauth_qq,
  p.num_orders, s.total_payment,
  CASE WHEN array_to_string(list_transform(p.project_slugs, lambda x: coalesce(x, '')), ',') = '' THEN ''
       ELSE ',' || array_to_string(list_transform(p.project_slugs, lambda x: coalesce(x, '')), ',') || ',' END AS project_slug_string,
  CASE WHEN array_to_string(list_transform(p.category_slugs, lambda x: coalesce(x, '')), ',') = '' THEN ''
       ELSE ',' || array_to_string(list_transform(p.category_slugs, lambda x: coalesce(x, '')), ',') || ',' END AS category_slug_string,
  CASE WHEN array_to_string(list_transform(s.promoters, lambda x: coalesce(x, '')), ',') = '' THEN ''
       ELSE ',' || array_to_string(list_transform(s.promoters, lambda x: coalesce(x, '')), ',') || ',' END AS promoter_username_string,
  s.status_num_pending, s.status_num_pending_deleted, s.status_num_paid, s.status_num_waiting_for_delivery,
  s.status_num_waiting_for_delivery_unpaid, s.status_num_delivered, s.status_num_waiting_for_pickup,
  s.status_num_waiting_for_pickup_unpaid, s.status_num_completed, s.status_num_closed, s.status_num_refund_pending,
  s.status_num_refunded, s.status_num_refund_failed
FROM base b JOIN purchase p ON p.profile_key = b.profile_key JOIN status s ON s.profile_key = b.profile_key
