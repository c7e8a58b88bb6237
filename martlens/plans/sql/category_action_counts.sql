WITH classified AS (
  SELECT *,
         CASE WHEN coalesce(click_category_id <> -1, false) THEN 'click'
              WHEN len(otok) > 0 THEN 'order'
              WHEN len(ptok) > 0 THEN 'pay'
              ELSE 'none' END AS action
  FROM (SELECT *, list_filter(list_transform(string_split(coalesce(order_category_ids, ''), ','), lambda t: trim(t)), lambda t: t <> '') AS otok,
               list_filter(list_transform(string_split(coalesce(pay_category_ids, ''), ','), lambda t: trim(t)), lambda t: t <> '') AS ptok
        FROM user_visit_action)
), exploded AS (
  SELECT action, unnest(cats) AS category_id FROM (
    SELECT *, CASE action
        WHEN 'click' THEN [click_category_id]
        WHEN 'order' THEN list_transform(otok, lambda t: CAST(t AS BIGINT))
        WHEN 'pay' THEN list_transform(ptok, lambda t: CAST(t AS BIGINT))
        ELSE CAST([] AS BIGINT[]) END AS cats
    FROM classified)
), counts AS (
  SELECT category_id,
         count(*) FILTER (WHERE action = 'click') AS click_count,
         count(*) FILTER (WHERE action = 'order') AS order_count,
         count(*) FILTER (WHERE action = 'pay') AS pay_count
  FROM exploded GROUP BY category_id
)
SELECT category_id, click_count, order_count, pay_count FROM counts
