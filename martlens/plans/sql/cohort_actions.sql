WITH cohort AS (
  SELECT a.* FROM user_visit_action a JOIN user_info u ON a.user_id = u.user_id
  WHERE a.date >= '2026-03-01' AND a.date <= '2026-03-30' AND u.age >= 20 AND u.age <= 50
)
SELECT date, user_id, session_id, page_id, action_time, search_keyword, click_category_id, click_product_id, order_category_ids, order_product_ids, pay_category_ids, pay_product_ids, city_id FROM cohort
