WITH numbered AS (
  SELECT row_number() OVER () AS order_no, order_product_ids AS ids FROM user_visit_action
), items AS (
  SELECT DISTINCT order_no, TRY_CAST(trim(id) AS BIGINT) AS id
  FROM (SELECT order_no, unnest(string_split(ids, ',')) AS id FROM numbered) WHERE regexp_full_match(trim(id), '[0-9]+')
), totals AS (
  SELECT id, count(*) AS orders FROM items GROUP BY id
), pairs AS (
  SELECT a.id AS product_id, b.id AS related_id, count(*) AS shared_orders
  FROM items a JOIN items b ON a.order_no = b.order_no AND a.id <> b.id GROUP BY a.id, b.id
)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY shared_orders DESC, related_id) AS INTEGER) AS rank,
       related_id, shared_orders, shared_orders / orders AS share
FROM pairs JOIN totals ON id = product_id QUALIFY rank <= 5
