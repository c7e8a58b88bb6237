WITH city_counts AS (
  SELECT a.click_category_id AS category_id, coalesce(c.city_name, 'unknown') AS label, count(*) AS n
  FROM user_visit_action a JOIN city_info c ON a.city_id = c.city_id
  WHERE coalesce(a.click_category_id <> -1, false)
  GROUP BY 1, 2
), ordered AS (
  SELECT category_id, label, n,
         row_number() OVER (PARTITION BY category_id ORDER BY n DESC, label) AS pos,
         sum(n) OVER (PARTITION BY category_id) AS total,
         count(*) OVER (PARTITION BY category_id) AS n_labels
  FROM city_counts
), picked AS (
  SELECT category_id, CAST(max(total) AS BIGINT) AS total, max(n_labels) AS n_labels,
         max(CASE WHEN pos = 1 THEN label END) AS l1, max(CASE WHEN pos = 1 THEN n END) AS n1,
         max(CASE WHEN pos = 2 THEN label END) AS l2, max(CASE WHEN pos = 2 THEN n END) AS n2
  FROM ordered WHERE pos <= 2 GROUP BY category_id
), shares AS (
  SELECT *,
         floor(CAST(n1 AS DOUBLE) / CAST(total AS DOUBLE) * 1000 + 0.5) / 10 AS p1,
         floor(CAST(n2 AS DOUBLE) / CAST(total AS DOUBLE) * 1000 + 0.5) / 10 AS p2
  FROM picked
), remarks AS (
  SELECT category_id, total,
         concat_ws(',',
           l1 || ':' || CAST(p1 AS VARCHAR) || '%',
           CASE WHEN l2 IS NOT NULL THEN l2 || ':' || CAST(p2 AS VARCHAR) || '%' END,
           CASE WHEN n_labels > 2 THEN '其他:' || CAST(floor((100.0 - p1 - p2) * 10 + 0.5) / 10 AS VARCHAR) || '%' END
         ) AS city_remark
  FROM shares
)
SELECT category_id, total, city_remark FROM remarks
