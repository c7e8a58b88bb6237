SELECT click_category_id AS category_id, session_id, count(*) AS click_count
FROM user_visit_action WHERE coalesce(click_category_id <> -1, false)
GROUP BY click_category_id, session_id
