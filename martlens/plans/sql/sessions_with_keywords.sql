SELECT session_id, count(*) AS matched_searches FROM user_visit_action
WHERE lower(trim(search_keyword)) IN ('phone case', '机械键盘') GROUP BY session_id
