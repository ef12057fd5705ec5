-- Records with at least one ok receipt: first ok time and number of ok receipts.
SELECT run_id, profile_key, min(received_at) AS acked_at, count(*) AS ok_receipts
FROM sync_receipt WHERE ok
GROUP BY run_id, profile_key
