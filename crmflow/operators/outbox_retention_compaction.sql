-- Per profile over all runs: the newest delivered staging, and the newest staging of all.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, profile_key ORDER BY staged_at DESC, payload DESC) AS n
    FROM sync_outbox
  ) WHERE n = 1
),
marked AS (
  SELECT l.*, EXISTS (
    SELECT 1 FROM sync_receipt r WHERE r.run_id = l.run_id AND r.profile_key = l.profile_key AND r.ok
  ) AS delivered
  FROM latest l
),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY profile_key ORDER BY staged_at DESC, run_id DESC) AS newest,
    row_number() OVER (PARTITION BY profile_key, delivered ORDER BY staged_at DESC, run_id DESC) AS newest_in_state
  FROM marked
)
SELECT run_id, profile_key, payload, staged_at, CASE WHEN delivered THEN 'delivered' ELSE 'pending' END AS state
FROM ranked
WHERE newest = 1 OR (delivered AND newest_in_state = 1)
