-- Each profile's email and phone in comparable forms.
WITH keyed AS (
  SELECT *,
    CASE WHEN id IS NOT NULL AND id <> 0 THEN 'uid' || CAST(id AS VARCHAR)
         WHEN guest_id IS NOT NULL AND guest_id <> 0 THEN 'gid' || CAST(guest_id AS VARCHAR) END AS profile_key
  FROM shop_customer
),
latest AS (
  SELECT profile_key, email, nullif(mobile, '') AS phone FROM keyed WHERE profile_key IS NOT NULL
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
)
SELECT profile_key, email,
  CASE WHEN regexp_full_match(e, '[^@]*@[^@]*\.[^@]*')
        AND NOT regexp_matches(e, '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]') THEN e END AS email_norm,
  phone,
  nullif(CASE WHEN starts_with(d2, '0') THEN substr(d2, 2) ELSE d2 END, '') AS phone_norm
FROM p
