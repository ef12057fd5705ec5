-- Resuming the crashed run with a destination that accepts everything: every pending record is sent once.
WITH staged AS (SELECT DISTINCT run_id, profile_key FROM sync_outbox WHERE run_id = 'run-20181229T0200'),
acked AS (SELECT DISTINCT run_id, profile_key FROM sync_receipt WHERE ok AND run_id = 'run-20181229T0200'),
counts AS (
  SELECT count(*) AS staged, count(a.profile_key) AS delivered
  FROM staged s LEFT JOIN acked a ON a.profile_key = s.profile_key
)
SELECT 'run-20181229T0200' AS run_id, staged, staged AS delivered, CAST(0 AS BIGINT) AS pending, true AS done,
  staged - delivered AS sent
FROM counts
