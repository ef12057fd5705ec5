-- Per category: linked projects, their ticket lines and distinct order ids.
WITH links AS (
  SELECT DISTINCT category_id, project_id FROM project_to_category WHERE category_id IS NOT NULL
),
projects AS (SELECT category_id, count(*) AS projects FROM links GROUP BY 1),
sold AS (
  SELECT l.category_id, count(*) AS lines, count(DISTINCT d.id) AS orders
  FROM links l JOIN order_detail d ON d.project_id = l.project_id GROUP BY 1
)
SELECT c.id AS category_id, c.slug, coalesce(p.projects, 0) AS projects,
  coalesce(s.lines, 0) AS lines, coalesce(s.orders, 0) AS orders
FROM category c LEFT JOIN projects p ON p.category_id = c.id LEFT JOIN sold s ON s.category_id = c.id
