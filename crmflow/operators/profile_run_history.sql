-- Per staged profile: runs that staged it, runs that delivered it, last ok receipt time among them.
WITH staged AS (SELECT DISTINCT run_id, profile_key FROM sync_outbox),
ok AS (SELECT run_id, profile_key, max(received_at) AS last_ok FROM sync_receipt WHERE ok GROUP BY run_id, profile_key)
SELECT s.profile_key, count(*) AS runs_staged, count(o.last_ok) AS runs_delivered, max(o.last_ok) AS last_delivered_at
FROM staged s LEFT JOIN ok o ON o.run_id = s.run_id AND o.profile_key = s.profile_key
GROUP BY s.profile_key
