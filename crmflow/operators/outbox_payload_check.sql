-- Staged payloads that cannot be sent: unparsable, not an object, or without an object custom_attributes.
WITH checked AS (
  SELECT run_id, profile_key, staged_at,
    CASE WHEN NOT json_valid(payload) THEN 'unparsable'
         WHEN json_type(CASE WHEN json_valid(payload) THEN payload ELSE 'null' END) <> 'OBJECT' THEN 'not_object'
         WHEN coalesce(json_type(CASE WHEN json_valid(payload) THEN payload ELSE '{}' END, '$.custom_attributes'), '') <> 'OBJECT' THEN 'no_attributes'
    END AS problem
  FROM sync_outbox
)
SELECT * FROM checked WHERE problem IS NOT NULL
