-- Staged records whose every receipt failed and whose largest attempt is below 3.
WITH latest AS (
  SELECT run_id, profile_key, arg_max(payload, (staged_at, payload)) AS payload
  FROM sync_outbox GROUP BY run_id, profile_key
),
stats AS (
  SELECT run_id, profile_key, max(attempt) AS attempts,
    count(*) FILTER (WHERE ok) AS oks, count(*) FILTER (WHERE ok = false) AS fails
  FROM sync_receipt GROUP BY run_id, profile_key
)
SELECT l.run_id, l.profile_key, CAST(s.attempts AS INTEGER) AS attempts, l.payload
FROM latest l JOIN stats s ON s.run_id = l.run_id AND s.profile_key = l.profile_key
WHERE s.oks = 0 AND s.fails > 0 AND s.attempts < 3
