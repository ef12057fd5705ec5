-- Sold projects without a bridge row, and bridge rows naming no category.
SELECT DISTINCT 'unmapped_project' AS kind, d.project_id AS ref_id, CAST(NULL AS BIGINT) AS category_id
FROM order_detail d
WHERE d.project_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM project_to_category b WHERE b.project_id = d.project_id)
UNION ALL
SELECT DISTINCT 'unknown_category', b.project_id, b.category_id
FROM project_to_category b
WHERE b.category_id IS NULL OR NOT EXISTS (SELECT 1 FROM category c WHERE c.id = b.category_id)
