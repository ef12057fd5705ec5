-- Per profile, the latest delivered staging across runs.
WITH latest AS (
  SELECT run_id, profile_key, arg_max(payload, (staged_at, payload)) AS payload, max(staged_at) AS staged_at
  FROM sync_outbox GROUP BY run_id, profile_key
),
delivered AS (
  SELECT l.* FROM latest l
  WHERE EXISTS (SELECT 1 FROM sync_receipt r WHERE r.run_id = l.run_id AND r.profile_key = l.profile_key AND r.ok)
)
SELECT profile_key,
  arg_max(run_id, (staged_at, run_id)) AS run_id,
  arg_max(payload, (staged_at, run_id)) AS payload,
  max(staged_at) AS staged_at
FROM delivered GROUP BY profile_key
