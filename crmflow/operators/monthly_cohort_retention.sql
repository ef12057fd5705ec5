-- Profiles first buying in a month, and how many of them buy n months later.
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
m AS (SELECT DISTINCT profile_key, CAST(date_trunc('month', created_at) AS DATE) AS month FROM placed),
c AS (SELECT profile_key, min(month) AS cohort FROM m GROUP BY 1),
a AS (
  SELECT c.cohort, CAST(date_diff('month', c.cohort, m.month) AS INTEGER) AS months_after, count(*) AS active
  FROM m JOIN c USING (profile_key) GROUP BY 1, 2
)
SELECT a.cohort, a.months_after, a.active, s.active AS cohort_size
FROM a JOIN a s ON s.cohort = a.cohort AND s.months_after = 0
