WITH classified AS (
  SELECT *,
         CASE WHEN coalesce(click_category_id <> -1, false) THEN 'click'
              WHEN len(otok) > 0 THEN 'order'
              WHEN len(ptok) > 0 THEN 'pay'
              ELSE 'none' END AS action
  FROM (SELECT *, list_filter(list_transform(string_split(coalesce(order_category_ids, ''), ','), lambda t: trim(t)), lambda t: t <> '') AS otok,
               list_filter(list_transform(string_split(coalesce(pay_category_ids, ''), ','), lambda t: trim(t)), lambda t: t <> '') AS ptok
        FROM user_visit_action)
), areas AS (
  SELECT area, count(DISTINCT session_id) FILTER (WHERE action = 'click') AS clicked_sessions,
         count(DISTINCT session_id) FILTER (WHERE action = 'order') AS ordered_sessions,
         count(DISTINCT session_id) FILTER (WHERE action = 'pay') AS paid_sessions
  FROM classified JOIN city_info USING (city_id) WHERE action <> 'none' GROUP BY area
)
SELECT *, ordered_sessions / nullif(clicked_sessions, 0) AS order_rate, paid_sessions / nullif(ordered_sessions, 0) AS pay_rate
FROM areas
