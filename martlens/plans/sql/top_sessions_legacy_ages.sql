WITH cohort AS (
  SELECT a.* FROM user_visit_action a JOIN user_info u ON a.user_id = u.user_id
  WHERE a.date >= '2026-03-01' AND a.date <= '2026-03-30' AND u.age >= 20 AND u.age >= 50
), classified AS (
  SELECT *,
         CASE WHEN coalesce(click_category_id <> -1, false) THEN 'click'
              WHEN len(otok) > 0 THEN 'order'
              WHEN len(ptok) > 0 THEN 'pay'
              ELSE 'none' END AS action
  FROM (SELECT *, list_filter(list_transform(string_split(coalesce(order_category_ids, ''), ','), lambda t: trim(t)), lambda t: t <> '') AS otok,
               list_filter(list_transform(string_split(coalesce(pay_category_ids, ''), ','), lambda t: trim(t)), lambda t: t <> '') AS ptok
        FROM cohort)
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
), top10 AS (
  SELECT CAST(row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC,
                                  CAST(category_id AS VARCHAR)) AS INTEGER) AS rank, *
  FROM counts
  QUALIFY rank <= 10
), sess AS (
  SELECT click_category_id AS category_id, session_id, count(*) AS click_count
  FROM cohort
  WHERE coalesce(click_category_id <> -1, false) AND click_category_id IN (SELECT category_id FROM top10)
  GROUP BY click_category_id, session_id
)
SELECT category_id, session_id, click_count FROM sess
QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, session_id) <= 10
