SELECT a.session_id, a.user_id, a.date, a.click_product_id, a.city_id, c.city_name, c.area
FROM user_visit_action a JOIN city_info c ON a.city_id = c.city_id
