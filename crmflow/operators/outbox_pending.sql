-- Staged records without an ok receipt of the same run, with their latest staging.
WITH latest AS (
  SELECT run_id, profile_key, arg_max(payload, (staged_at, payload)) AS payload, max(staged_at) AS staged_at
  FROM sync_outbox GROUP BY run_id, profile_key
)
SELECT l.run_id, l.profile_key, l.payload, l.staged_at
FROM latest l
WHERE NOT EXISTS (
  SELECT 1 FROM sync_receipt r WHERE r.run_id = l.run_id AND r.profile_key = l.profile_key AND r.ok
)
