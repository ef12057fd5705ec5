-- Staging and sending every ready-made profile with a destination that accepts everything.
SELECT 'run-test-1' AS run_id, count(DISTINCT user_id) AS staged, count(DISTINCT user_id) AS delivered,
  CAST(0 AS BIGINT) AS pending, true AS done
FROM prebuilt_profile
