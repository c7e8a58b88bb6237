WITH pclicks AS (
  SELECT c.area, a.click_product_id AS product_id, coalesce(c.city_name, 'unknown') AS label
  FROM user_visit_action a JOIN city_info c ON a.city_id = c.city_id
  WHERE a.click_product_id > 0
), city_counts AS (
  SELECT area, product_id, label, count(*) AS n FROM pclicks GROUP BY area, product_id, label
), per_product AS (
  SELECT area, product_id, CAST(sum(n) AS BIGINT) AS click_count FROM city_counts GROUP BY area, product_id
), ranked AS (
  SELECT area, product_id, click_count,
         CAST(dense_rank() OVER (PARTITION BY area ORDER BY click_count DESC) AS INTEGER) AS rank
  FROM per_product QUALIFY rank <= 3
), ordered AS (
  SELECT area, product_id, label, n,
         row_number() OVER (PARTITION BY area, product_id ORDER BY n DESC, label) AS pos,
         sum(n) OVER (PARTITION BY area, product_id) AS total,
         count(*) OVER (PARTITION BY area, product_id) AS n_labels
  FROM city_counts
), picked AS (
  SELECT area, product_id, CAST(max(total) AS BIGINT) AS total, max(n_labels) AS n_labels,
         max(CASE WHEN pos = 1 THEN label END) AS l1, max(CASE WHEN pos = 1 THEN n END) AS n1,
         max(CASE WHEN pos = 2 THEN label END) AS l2, max(CASE WHEN pos = 2 THEN n END) AS n2
  FROM ordered WHERE pos <= 2 GROUP BY area, product_id
), shares AS (
  SELECT *,
         floor(CAST(n1 AS DOUBLE) / CAST(total AS DOUBLE) * 1000 + 0.5) / 10 AS p1,
         floor(CAST(n2 AS DOUBLE) / CAST(total AS DOUBLE) * 1000 + 0.5) / 10 AS p2
  FROM picked
), remarks AS (
  SELECT area, product_id, total,
         concat_ws(',',
           l1 || ':' || CAST(p1 AS VARCHAR) || '%',
           CASE WHEN l2 IS NOT NULL THEN l2 || ':' || CAST(p2 AS VARCHAR) || '%' END,
           CASE WHEN n_labels > 2 THEN '其他:' || CAST(floor((100.0 - p1 - p2) * 10 + 0.5) / 10 AS VARCHAR) || '%' END
         ) AS city_remark
  FROM shares
)
SELECT r.area, r.product_id, p.product_name, r.click_count, r.rank, m.city_remark
FROM ranked r JOIN product_info p ON r.product_id = p.product_id
JOIN remarks m ON r.area IS NOT DISTINCT FROM m.area AND r.product_id = m.product_id
