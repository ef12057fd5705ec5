-- Each guest id held together with a registered id, mapped to uid<id> of the newest such row.
SELECT guest_id, 'uid' || CAST(arg_max(id, seq) AS VARCHAR) AS alias_key
FROM shop_customer
WHERE id IS NOT NULL AND id <> 0 AND guest_id IS NOT NULL AND guest_id <> 0
GROUP BY guest_id
