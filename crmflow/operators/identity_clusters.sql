-- Connected components of profiles linked by a shared present guest id, a guest
-- alias or a shared normalized email or phone; the cluster id is the smallest key.
WITH RECURSIVE keyed AS (
  SELECT *,
    CASE WHEN id IS NOT NULL AND id <> 0 THEN 'uid' || CAST(id AS VARCHAR)
         WHEN guest_id IS NOT NULL AND guest_id <> 0 THEN 'gid' || CAST(guest_id AS VARCHAR) END AS profile_key
  FROM shop_customer
),
latest AS (
  SELECT profile_key, guest_id, email, nullif(mobile, '') AS phone FROM keyed WHERE profile_key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY profile_key ORDER BY seq DESC) = 1
),
n AS (
  SELECT *,
    lower(regexp_replace(email, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS e,
    regexp_replace(phone, '[^0-9]', '', 'g') AS d
  FROM latest
),
p AS (
  SELECT *,
    CASE WHEN starts_with(d, '0086') THEN substr(d, 5)
         WHEN starts_with(d, '86') AND length(d) = 13 THEN substr(d, 3)
         ELSE d END AS d2
  FROM n
),
contacts AS (
  SELECT profile_key, guest_id,
    CASE WHEN regexp_full_match(e, '[^@]*@[^@]*\.[^@]*')
          AND NOT regexp_matches(e, '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]') THEN e END AS email_norm,
    nullif(CASE WHEN starts_with(d2, '0') THEN substr(d2, 2) ELSE d2 END, '') AS phone_norm
  FROM p
),
aliases AS (
  SELECT guest_id, 'uid' || CAST(arg_max(id, seq) AS VARCHAR) AS alias_key
  FROM shop_customer
  WHERE id IS NOT NULL AND id <> 0 AND guest_id IS NOT NULL AND guest_id <> 0
  GROUP BY guest_id
),
edges AS (
  SELECT a.profile_key AS u, b.profile_key AS v FROM contacts a JOIN contacts b
    ON a.guest_id = b.guest_id AND a.guest_id <> 0 AND a.profile_key <> b.profile_key
  UNION SELECT c.profile_key, al.alias_key FROM contacts c JOIN aliases al ON al.guest_id = c.guest_id
    WHERE c.guest_id <> 0 AND al.alias_key IN (SELECT profile_key FROM contacts) AND al.alias_key <> c.profile_key
  UNION SELECT a.profile_key, b.profile_key FROM contacts a JOIN contacts b
    ON a.email_norm = b.email_norm AND a.profile_key <> b.profile_key
  UNION SELECT a.profile_key, b.profile_key FROM contacts a JOIN contacts b
    ON a.phone_norm = b.phone_norm AND a.profile_key <> b.profile_key
),
und AS (SELECT u, v FROM edges UNION SELECT v, u FROM edges),
reach(node, other) AS (
  SELECT profile_key, profile_key FROM contacts
  UNION
  SELECT r.node, e.v FROM reach r JOIN und e ON e.u = r.other
)
SELECT node AS profile_key, min(other) AS cluster_id, count(*) AS cluster_size
FROM reach GROUP BY node
