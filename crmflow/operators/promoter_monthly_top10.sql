-- Per month, the ten promoters with the most payable revenue (ties: smaller id).
WITH s AS (
  SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, promoter_id,
    CAST(sum(payment) AS DECIMAL(28,2)) AS revenue, count(*) AS orders
  FROM (SELECT DISTINCT id, promoter_id, status, payment, created_at FROM shop_order) o
  WHERE status IN ('paid', 'delivered', 'completed') AND promoter_id IN (SELECT id FROM promoter)
  GROUP BY 1, 2
)
SELECT month, rank, promoter_id, revenue, orders FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY revenue DESC NULLS LAST, promoter_id) AS INTEGER) AS rank FROM s
) WHERE rank <= 10
