-- Received records that their run never staged.
SELECT r.run_id, r.profile_key, count(*) AS receipts
FROM sync_receipt r
WHERE NOT EXISTS (SELECT 1 FROM sync_outbox o WHERE o.run_id = r.run_id AND o.profile_key = r.profile_key)
GROUP BY r.run_id, r.profile_key
