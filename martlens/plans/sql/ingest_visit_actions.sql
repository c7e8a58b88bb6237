SELECT date, user_id, session_id, page_id, action_time, search_keyword, click_category_id, click_product_id, order_category_ids, order_product_ids, pay_category_ids, pay_product_ids, city_id FROM user_visit_action
WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND strftime(TRY_STRPTIME(date, '%Y-%m-%d'), '%Y-%m-%d') = date
