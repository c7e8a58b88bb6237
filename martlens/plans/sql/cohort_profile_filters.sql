SELECT a.date, a.user_id, a.session_id, a.city_id, a.click_category_id
FROM user_visit_action a JOIN user_info u ON a.user_id = u.user_id
WHERE a.date >= '2026-03-01' AND a.date <= '2026-03-30' AND u.age >= 20 AND u.age <= 50
  AND lower(trim(u.professional)) IN ('engineer', 'teacher')
  AND lower(trim(u.gender)) IN ('female')
  AND a.city_id IN (3, 5, 8)
