-- Per run: distinct staged keys, those with an ok receipt of the run, the rest pending.
WITH staged AS (SELECT DISTINCT run_id, profile_key FROM sync_outbox),
acked AS (SELECT DISTINCT run_id, profile_key FROM sync_receipt WHERE ok),
per_run AS (
  SELECT s.run_id, count(*) AS staged, count(a.profile_key) AS delivered
  FROM staged s LEFT JOIN acked a ON a.run_id = s.run_id AND a.profile_key = s.profile_key
  GROUP BY s.run_id
)
SELECT run_id, staged, delivered, staged - delivered AS pending, staged = delivered AS done FROM per_run
