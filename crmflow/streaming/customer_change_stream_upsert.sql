-- Per profile key, the customer row with the largest seq.
WITH keyed AS (
  SELECT *,
    CASE WHEN id IS NOT NULL AND id <> 0 THEN 'uid' || CAST(id AS VARCHAR)
         WHEN guest_id IS NOT NULL AND guest_id <> 0 THEN 'gid' || CAST(guest_id AS VARCHAR) END AS profile_key
  FROM shop_customer
)
SELECT profile_key, seq, id, guest_id, first_name, last_name, mobile, email
FROM keyed WHERE profile_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY profile_key ORDER BY seq DESC) = 1
