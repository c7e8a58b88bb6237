SELECT session_id, count(*) AS matched_clicks FROM user_visit_action
WHERE click_category_id IN (3, 7, 11) GROUP BY session_id
