WITH stored AS (
  SELECT * FROM user_visit_action
  WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date AS DATE) IS NOT NULL
), listed AS (
  SELECT a.*, coalesce(click_category_id <> -1, FALSE) AS is_click,
         list_filter(list_transform(string_split(coalesce(order_category_ids, ''), ','), lambda t: trim(t)), lambda t: t <> '') AS orders,
         list_filter(list_transform(string_split(coalesce(pay_category_ids, ''), ','), lambda t: trim(t)), lambda t: t <> '') AS pays
  FROM stored a JOIN user_info u ON a.user_id = u.user_id
  WHERE date BETWEEN '2026-03-01' AND '2026-03-30' AND u.age BETWEEN 20 AND 50
), touched AS (
  SELECT session_id, click_category_id AS category_id, 1 AS c, 0 AS o, 0 AS p FROM listed WHERE is_click
  UNION ALL
  SELECT session_id, CAST(unnest(orders) AS BIGINT), 0, 1, 0 FROM listed WHERE NOT is_click AND len(orders) > 0
  UNION ALL
  SELECT session_id, CAST(unnest(pays) AS BIGINT), 0, 0, 1 FROM listed WHERE NOT is_click AND len(orders) = 0 AND len(pays) > 0
), top AS (
  SELECT category_id FROM touched GROUP BY category_id
  ORDER BY sum(c) DESC, sum(o) DESC, sum(p) DESC, CAST(category_id AS VARCHAR) LIMIT 10
), sessions AS (
  SELECT category_id, least(10, count(DISTINCT session_id)) AS n FROM touched JOIN top USING (category_id) WHERE c = 1 GROUP BY category_id
), products AS (
  SELECT area, click_product_id AS product_id, count(*) AS n
  FROM stored JOIN city_info USING (city_id) WHERE click_product_id > 0 GROUP BY ALL
), ranked AS (
  SELECT * FROM products QUALIFY dense_rank() OVER (PARTITION BY area ORDER BY n DESC) <= 3
)
SELECT 'user_visit_action' AS table_name, count(*) AS row_count FROM stored
UNION ALL SELECT 'user_info', count(*) FROM user_info
UNION ALL SELECT 'product_info', count(*) FROM product_info
UNION ALL SELECT 'city_info', count(*) FROM city_info
UNION ALL SELECT 'category_top10', count(*) FROM top
UNION ALL SELECT 'top10_cid_top10_sid_count', coalesce(CAST(sum(n) AS BIGINT), 0) FROM sessions
UNION ALL SELECT 'area_product_top3_info', count(*) FROM ranked JOIN product_info USING (product_id)
