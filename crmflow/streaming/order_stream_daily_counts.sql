-- Per created day: distinct orders, payable ones and their exact payment sum.
WITH o AS (SELECT DISTINCT id, status, payment, created_at FROM shop_order)
SELECT CAST(created_at AS DATE) AS day,
       count(*) AS orders,
       count(*) FILTER (WHERE status IN ('paid', 'delivered', 'completed')) AS payable_orders,
       CAST(coalesce(sum(payment) FILTER (WHERE status IN ('paid', 'delivered', 'completed')), 0) AS DECIMAL(28, 2)) AS payable_amount
FROM o
GROUP BY 1
