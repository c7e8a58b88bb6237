WITH timed AS (
  SELECT *, CASE WHEN regexp_full_match(action_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') THEN TRY_CAST(action_time AS TIMESTAMP) END AS acted_at
  FROM user_visit_action
), days AS (
  SELECT DISTINCT user_id, CAST(acted_at AS DATE) AS day FROM timed WHERE acted_at IS NOT NULL
), firsts AS (
  SELECT user_id, min(day) AS first_day FROM days GROUP BY user_id
), sizes AS (
  SELECT first_day, count(*) AS users FROM firsts GROUP BY first_day
)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_later, count(*) AS active_users, count(*) / any_value(users) AS retention
FROM days JOIN firsts USING (user_id) JOIN sizes USING (first_day) GROUP BY ALL
