-- One base profile per profile key: the newest customer row (largest seq) wins.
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
