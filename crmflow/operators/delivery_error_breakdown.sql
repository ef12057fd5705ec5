-- Failed attempts per run and destination error code (errors[0].code of a JSON object body, else 'other').
WITH failed AS (SELECT DISTINCT * FROM sync_receipt WHERE ok = false),
coded AS (
  SELECT *,
    CASE WHEN json_valid(error) THEN
      CASE WHEN json_type(error) = 'OBJECT' THEN coalesce(json_extract_string(error, '$.errors[0].code'), 'other') ELSE 'other' END
    ELSE 'other' END AS code
  FROM failed
)
SELECT run_id, code, count(DISTINCT (profile_key, attempt)) AS failures, count(DISTINCT profile_key) AS keys
FROM coded GROUP BY run_id, code
