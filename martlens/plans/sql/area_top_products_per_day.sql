WITH pclicks AS (
  SELECT a.date AS date, c.area, a.click_product_id AS product_id, coalesce(c.city_name, 'unknown') AS label
  FROM user_visit_action a JOIN city_info c ON a.city_id = c.city_id
  WHERE a.click_product_id > 0
), city_counts AS (
  SELECT date, area, product_id, label, count(*) AS n FROM pclicks GROUP BY date, area, product_id, label
), per_product AS (
  SELECT date, area, product_id, CAST(sum(n) AS BIGINT) AS click_count FROM city_counts GROUP BY date, area, product_id
), ranked AS (
  SELECT date, area, product_id, click_count,
         CAST(dense_rank() OVER (PARTITION BY date, area ORDER BY click_count DESC) AS INTEGER) AS rank
  FROM per_product QUALIFY rank <= 3
)
SELECT r.date, r.area, r.product_id, p.product_name, r.click_count, r.rank
FROM ranked r JOIN product_info p ON r.product_id = p.product_id
