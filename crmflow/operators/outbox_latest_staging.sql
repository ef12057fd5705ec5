-- One current staging per run and key: the latest staged_at (then the largest payload), with the staging count.
SELECT run_id, profile_key,
  arg_max(payload, (staged_at, payload)) AS payload,
  max(staged_at) AS staged_at,
  count(*) AS stagings
FROM sync_outbox
GROUP BY run_id, profile_key
