-- First-stage purchase roll-up per raw (customer_id, guest_id) pair, NULL grouped with NULL.
WITH lines AS (
  SELECT o.id, o.customer_id, o.guest_id, d.project_slug, c.slug AS category_slug
  FROM shop_order o
  LEFT JOIN order_detail d ON d.id = o.id
  LEFT JOIN project_to_category b ON b.project_id = d.project_id
  LEFT JOIN category c ON c.id = b.category_id
)
SELECT customer_id, guest_id, count(DISTINCT id) AS num_orders,
  CASE WHEN bool_or(project_slug IS NULL)
       THEN list_append(coalesce(list_sort(list(DISTINCT project_slug) FILTER (WHERE project_slug IS NOT NULL)), []), NULL)
       ELSE coalesce(list_sort(list(DISTINCT project_slug) FILTER (WHERE project_slug IS NOT NULL)), []) END AS project_slugs,
  CASE WHEN bool_or(category_slug IS NULL)
       THEN list_append(coalesce(list_sort(list(DISTINCT category_slug) FILTER (WHERE category_slug IS NOT NULL)), []), NULL)
       ELSE coalesce(list_sort(list(DISTINCT category_slug) FILTER (WHERE category_slug IS NOT NULL)), []) END AS category_slugs
FROM lines
GROUP BY customer_id, guest_id
