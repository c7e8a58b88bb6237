WITH timed AS (
  SELECT *, CASE WHEN regexp_full_match(action_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') THEN TRY_CAST(action_time AS TIMESTAMP) END AS acted_at
  FROM user_visit_action
), ordered AS (
  SELECT user_id, acted_at, unnest(list_distinct(list_transform(string_split(order_product_ids, ','), lambda t: TRY_CAST(trim(t) AS BIGINT)))) AS product_id
  FROM timed WHERE acted_at IS NOT NULL
), paid AS (
  SELECT user_id, acted_at, unnest(list_distinct(list_transform(string_split(pay_product_ids, ','), lambda t: TRY_CAST(trim(t) AS BIGINT)))) AS product_id
  FROM timed WHERE acted_at IS NOT NULL
), last_paid AS (
  SELECT user_id, product_id, max(acted_at) AS paid_at FROM paid GROUP BY user_id, product_id
)
SELECT user_id, product_id, max(acted_at) AS last_ordered, count(*) AS open_orders
FROM ordered LEFT JOIN last_paid USING (user_id, product_id)
WHERE product_id IS NOT NULL AND (paid_at IS NULL OR acted_at > paid_at)
GROUP BY user_id, product_id
