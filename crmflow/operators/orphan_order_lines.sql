-- Ticket lines whose order id is missing from the orders, per id.
SELECT d.id, count(*) AS lines, count(DISTINCT d.project_id) AS projects
FROM order_detail d
WHERE NOT EXISTS (SELECT 1 FROM shop_order o WHERE o.id = d.id)
GROUP BY d.id
