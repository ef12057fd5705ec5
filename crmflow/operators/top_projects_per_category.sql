-- Per category, its five linked projects with the most distinct orders (ties: smaller id).
WITH links AS (
  SELECT DISTINCT category_id, project_id FROM project_to_category WHERE category_id IN (SELECT id FROM category)
),
po AS (SELECT project_id, count(DISTINCT id) AS orders FROM order_detail WHERE project_id IS NOT NULL GROUP BY 1)
SELECT category_id, rank, project_id, orders FROM (
  SELECT l.category_id, l.project_id, po.orders,
    CAST(row_number() OVER (PARTITION BY l.category_id ORDER BY po.orders DESC, l.project_id) AS INTEGER) AS rank
  FROM links l JOIN po ON po.project_id = l.project_id WHERE po.orders > 0
) WHERE rank <= 5
