-- Per profile, over distinct orders with a known promoter: status counters, payable spend, promoter names.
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
