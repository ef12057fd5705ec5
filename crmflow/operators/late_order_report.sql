-- Orders created more than 24 hours before the newest order among smaller ids.
WITH d AS (SELECT DISTINCT id, created_at FROM shop_order),
w AS (
  SELECT id, created_at,
         max(created_at) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM d
)
SELECT id, created_at,
       CAST(floor((epoch_us(prior_max) - epoch_us(created_at)) / 1000000) AS BIGINT) AS lag_seconds
FROM w
WHERE created_at < prior_max - INTERVAL 24 HOUR
