-- Final delivery state per received record.
SELECT run_id, profile_key,
  CASE WHEN bool_or(coalesce(ok, false)) THEN 'delivered'
       WHEN bool_or(coalesce(NOT ok, false)) THEN 'failed'
       ELSE 'unknown' END AS state,
  count(DISTINCT attempt) AS attempts,
  arg_max(error, (received_at, error)) FILTER (WHERE ok = false) AS last_error,
  min(received_at) FILTER (WHERE ok) AS first_ok_at
FROM sync_receipt
GROUP BY run_id, profile_key
