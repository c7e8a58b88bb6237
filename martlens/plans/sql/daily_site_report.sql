WITH classified AS (
  SELECT *,
         CASE WHEN coalesce(click_category_id <> -1, false) THEN 'click'
              WHEN len(otok) > 0 THEN 'order'
              WHEN len(ptok) > 0 THEN 'pay'
              ELSE 'none' END AS action
  FROM (SELECT *, list_filter(list_transform(string_split(coalesce(order_category_ids, ''), ','), lambda t: trim(t)), lambda t: t <> '') AS otok,
               list_filter(list_transform(string_split(coalesce(pay_category_ids, ''), ','), lambda t: trim(t)), lambda t: t <> '') AS ptok
        FROM user_visit_action)
), timed AS (
  SELECT *, CASE WHEN regexp_full_match(action_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') THEN TRY_CAST(action_time AS TIMESTAMP) END AS acted_at
  FROM classified
), sessions AS (
  SELECT session_id, CAST(min(acted_at) AS DATE) AS day, count(*) AS n, date_diff('second', min(acted_at), max(acted_at)) AS seconds
  FROM timed WHERE acted_at IS NOT NULL GROUP BY session_id
), lengths AS (
  SELECT day, count(*) AS session_count, count(*) FILTER (WHERE n = 1) AS single_action_sessions,
         quantile_disc(seconds, 0.5) AS median_seconds, quantile_disc(seconds, 0.95) AS p95_seconds
  FROM sessions GROUP BY day
), actions AS (
  SELECT day, count(DISTINCT user_id) AS user_count, count(*) FILTER (WHERE action = 'click') AS click_count,
         count(*) FILTER (WHERE action = 'order') AS order_count, count(*) FILTER (WHERE action = 'pay') AS pay_count
  FROM timed JOIN sessions USING (session_id) WHERE acted_at IS NOT NULL GROUP BY day
)
SELECT day, session_count, user_count, single_action_sessions, click_count, order_count, pay_count, median_seconds, p95_seconds
FROM lengths JOIN actions USING (day)
