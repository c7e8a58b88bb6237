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
SELECT session_id, user_id, date, action FROM classified
