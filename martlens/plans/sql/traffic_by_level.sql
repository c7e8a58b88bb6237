WITH clicks AS (
  SELECT area, city_id, click_category_id AS category_id, session_id, user_id
  FROM user_visit_action JOIN city_info USING (city_id) WHERE click_category_id <> -1
)
SELECT CASE WHEN grouping(city_id) = 0 THEN 'city' WHEN grouping(area) = 0 THEN 'area' ELSE 'all' END AS place_level,
       grouping(category_id) = 1 AS all_categories, area, city_id, category_id, count(*) AS click_count,
       count(DISTINCT session_id) AS session_count, count(DISTINCT user_id) AS user_count
FROM clicks
GROUP BY GROUPING SETS ((), (category_id), (area), (area, category_id), (area, city_id), (area, city_id, category_id))
