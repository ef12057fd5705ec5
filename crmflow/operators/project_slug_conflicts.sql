-- Projects sold under two or more exact slug spellings.
WITH pairs AS (
  SELECT project_id, project_slug AS slug, count(*) AS lines
  FROM order_detail WHERE project_id IS NOT NULL AND project_slug IS NOT NULL
  GROUP BY project_id, project_slug
)
SELECT * FROM pairs WHERE project_id IN (SELECT project_id FROM pairs GROUP BY project_id HAVING count(*) >= 2)
