-- Orders updated after the watermark 2018-06-01, one row per id, each carrying
-- the largest updated_at among them as the next watermark.
WITH changed AS (
  SELECT DISTINCT id, customer_id, guest_id, status, deleted_at, promoter_id, payment, created_at, updated_at
  FROM shop_order
  WHERE updated_at > TIMESTAMP '2018-06-01 00:00:00'
)
SELECT *, max(updated_at) OVER () AS next_watermark FROM changed
