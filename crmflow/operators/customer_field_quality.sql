-- Completeness of each customer column.
WITH cells AS (
  UNPIVOT (SELECT CAST(seq AS VARCHAR) AS seq, CAST(id AS VARCHAR) AS id, CAST(guest_id AS VARCHAR) AS guest_id,
                  first_name, last_name, mobile, tpps, email, password,
                  CAST(created_at AS VARCHAR) AS created_at, CAST(updated_at AS VARCHAR) AS updated_at
           FROM shop_customer)
  ON COLUMNS(*) INTO NAME column_name VALUE value
),
stats AS (
  SELECT column_name, count(DISTINCT value) AS distinct_values, count(*) AS non_null,
    count(*) FILTER (WHERE value = '') AS empties,
    count(*) FILTER (WHERE regexp_replace(value, '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') = '') AS blank
  FROM cells GROUP BY column_name
),
names AS (
  SELECT * FROM (VALUES ('seq', false), ('id', false), ('guest_id', false), ('first_name', true), ('last_name', true),
    ('mobile', true), ('tpps', true), ('email', true), ('password', true), ('created_at', false), ('updated_at', false)) v(column_name, is_string)
)
SELECT n.column_name, (SELECT count(*) FROM shop_customer) AS row_count,
  (SELECT count(*) FROM shop_customer) - coalesce(s.non_null, 0) AS nulls,
  CASE WHEN n.is_string THEN coalesce(s.empties, 0) ELSE 0 END AS empties,
  CASE WHEN n.is_string THEN coalesce(s.blank, 0) ELSE 0 END AS blank,
  coalesce(s.distinct_values, 0) AS distinct_values
FROM names n LEFT JOIN stats s ON s.column_name = n.column_name
