WITH classified AS (
  SELECT *,
         CASE WHEN coalesce(click_category_id <> -1, false) THEN 'click'
              WHEN len(otok) > 0 THEN 'order'
              WHEN len(ptok) > 0 THEN 'pay'
              ELSE 'none' END AS action
  FROM (SELECT *, list_filter(list_transform(string_split(coalesce(order_category_ids, ''), ','), lambda t: trim(t)), lambda t: t <> '') AS otok,
               list_filter(list_transform(string_split(coalesce(pay_category_ids, ''), ','), lambda t: trim(t)), lambda t: t <> '') AS ptok
        FROM user_visit_action)
)
SELECT lower(trim(search_keyword)) AS keyword, count(*) AS search_count,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM classified c WHERE c.session_id = s.session_id
                                      AND c.action = 'click' AND c.action_time > s.action_time)) AS clicked_searches,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM classified c WHERE c.session_id = s.session_id
                                      AND c.action = 'order' AND c.action_time > s.action_time)) AS ordered_searches
FROM user_visit_action s WHERE trim(search_keyword) <> '' GROUP BY keyword
