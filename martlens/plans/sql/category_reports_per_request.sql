WITH conds AS (
  SELECT request_id,
         nullif(trim(CASE WHEN length(regexp_extract(params, '(?:^|[{,])\s*"?startDate"?\s*:\s*"([^"]*)"', 1)) > 0 THEN regexp_extract(params, '(?:^|[{,])\s*"?startDate"?\s*:\s*"([^"]*)"', 1) ELSE regexp_extract(params, '(?:^|[{,])\s*"?startDate"?\s*:\s*([^",}]*)', 1) END), '') AS start_date,
         nullif(trim(CASE WHEN length(regexp_extract(params, '(?:^|[{,])\s*"?endDate"?\s*:\s*"([^"]*)"', 1)) > 0 THEN regexp_extract(params, '(?:^|[{,])\s*"?endDate"?\s*:\s*"([^"]*)"', 1) ELSE regexp_extract(params, '(?:^|[{,])\s*"?endDate"?\s*:\s*([^",}]*)', 1) END), '') AS end_date,
         TRY_CAST(nullif(trim(CASE WHEN length(regexp_extract(params, '(?:^|[{,])\s*"?startAge"?\s*:\s*"([^"]*)"', 1)) > 0 THEN regexp_extract(params, '(?:^|[{,])\s*"?startAge"?\s*:\s*"([^"]*)"', 1) ELSE regexp_extract(params, '(?:^|[{,])\s*"?startAge"?\s*:\s*([^",}]*)', 1) END), '') AS INTEGER) AS start_age,
         TRY_CAST(nullif(trim(CASE WHEN length(regexp_extract(params, '(?:^|[{,])\s*"?endAge"?\s*:\s*"([^"]*)"', 1)) > 0 THEN regexp_extract(params, '(?:^|[{,])\s*"?endAge"?\s*:\s*"([^"]*)"', 1) ELSE regexp_extract(params, '(?:^|[{,])\s*"?endAge"?\s*:\s*([^",}]*)', 1) END), '') AS INTEGER) AS end_age,
         CASE WHEN len(list_filter(list_transform(string_split(coalesce(nullif(trim(CASE WHEN length(regexp_extract(params, '(?:^|[{,])\s*"?professionals"?\s*:\s*"([^"]*)"', 1)) > 0 THEN regexp_extract(params, '(?:^|[{,])\s*"?professionals"?\s*:\s*"([^"]*)"', 1) ELSE regexp_extract(params, '(?:^|[{,])\s*"?professionals"?\s*:\s*([^",}]*)', 1) END), ''), ''), ','), lambda t: trim(t)), lambda t: t <> '')) > 0 THEN list_filter(list_transform(string_split(coalesce(nullif(trim(CASE WHEN length(regexp_extract(params, '(?:^|[{,])\s*"?professionals"?\s*:\s*"([^"]*)"', 1)) > 0 THEN regexp_extract(params, '(?:^|[{,])\s*"?professionals"?\s*:\s*"([^"]*)"', 1) ELSE regexp_extract(params, '(?:^|[{,])\s*"?professionals"?\s*:\s*([^",}]*)', 1) END), ''), ''), ','), lambda t: trim(t)), lambda t: t <> '') END AS professionals,
         CASE WHEN len(list_filter(list_transform(string_split(coalesce(nullif(trim(CASE WHEN length(regexp_extract(params, '(?:^|[{,])\s*"?city"?\s*:\s*"([^"]*)"', 1)) > 0 THEN regexp_extract(params, '(?:^|[{,])\s*"?city"?\s*:\s*"([^"]*)"', 1) ELSE regexp_extract(params, '(?:^|[{,])\s*"?city"?\s*:\s*([^",}]*)', 1) END), ''), ''), ','), lambda t: trim(t)), lambda t: t <> '')) > 0 THEN list_filter(list_transform(string_split(coalesce(nullif(trim(CASE WHEN length(regexp_extract(params, '(?:^|[{,])\s*"?city"?\s*:\s*"([^"]*)"', 1)) > 0 THEN regexp_extract(params, '(?:^|[{,])\s*"?city"?\s*:\s*"([^"]*)"', 1) ELSE regexp_extract(params, '(?:^|[{,])\s*"?city"?\s*:\s*([^",}]*)', 1) END), ''), ''), ','), lambda t: trim(t)), lambda t: t <> '') END AS city,
         CASE WHEN len(list_filter(list_transform(string_split(coalesce(nullif(trim(CASE WHEN length(regexp_extract(params, '(?:^|[{,])\s*"?gender"?\s*:\s*"([^"]*)"', 1)) > 0 THEN regexp_extract(params, '(?:^|[{,])\s*"?gender"?\s*:\s*"([^"]*)"', 1) ELSE regexp_extract(params, '(?:^|[{,])\s*"?gender"?\s*:\s*([^",}]*)', 1) END), ''), ''), ','), lambda t: trim(t)), lambda t: t <> '')) > 0 THEN list_filter(list_transform(string_split(coalesce(nullif(trim(CASE WHEN length(regexp_extract(params, '(?:^|[{,])\s*"?gender"?\s*:\s*"([^"]*)"', 1)) > 0 THEN regexp_extract(params, '(?:^|[{,])\s*"?gender"?\s*:\s*"([^"]*)"', 1) ELSE regexp_extract(params, '(?:^|[{,])\s*"?gender"?\s*:\s*([^",}]*)', 1) END), ''), ''), ','), lambda t: trim(t)), lambda t: t <> '') END AS gender,
         CASE WHEN len(list_filter(list_transform(string_split(coalesce(nullif(trim(CASE WHEN length(regexp_extract(params, '(?:^|[{,])\s*"?keywords"?\s*:\s*"([^"]*)"', 1)) > 0 THEN regexp_extract(params, '(?:^|[{,])\s*"?keywords"?\s*:\s*"([^"]*)"', 1) ELSE regexp_extract(params, '(?:^|[{,])\s*"?keywords"?\s*:\s*([^",}]*)', 1) END), ''), ''), ','), lambda t: trim(t)), lambda t: t <> '')) > 0 THEN list_filter(list_transform(string_split(coalesce(nullif(trim(CASE WHEN length(regexp_extract(params, '(?:^|[{,])\s*"?keywords"?\s*:\s*"([^"]*)"', 1)) > 0 THEN regexp_extract(params, '(?:^|[{,])\s*"?keywords"?\s*:\s*"([^"]*)"', 1) ELSE regexp_extract(params, '(?:^|[{,])\s*"?keywords"?\s*:\s*([^",}]*)', 1) END), ''), ''), ','), lambda t: trim(t)), lambda t: t <> '') END AS keywords,
         CASE WHEN len(list_filter(list_transform(string_split(coalesce(nullif(trim(CASE WHEN length(regexp_extract(params, '(?:^|[{,])\s*"?categoryIds"?\s*:\s*"([^"]*)"', 1)) > 0 THEN regexp_extract(params, '(?:^|[{,])\s*"?categoryIds"?\s*:\s*"([^"]*)"', 1) ELSE regexp_extract(params, '(?:^|[{,])\s*"?categoryIds"?\s*:\s*([^",}]*)', 1) END), ''), ''), ','), lambda t: trim(t)), lambda t: t <> '')) > 0 THEN list_filter(list_transform(string_split(coalesce(nullif(trim(CASE WHEN length(regexp_extract(params, '(?:^|[{,])\s*"?categoryIds"?\s*:\s*"([^"]*)"', 1)) > 0 THEN regexp_extract(params, '(?:^|[{,])\s*"?categoryIds"?\s*:\s*"([^"]*)"', 1) ELSE regexp_extract(params, '(?:^|[{,])\s*"?categoryIds"?\s*:\s*([^",}]*)', 1) END), ''), ''), ','), lambda t: trim(t)), lambda t: t <> '') END AS category_ids,
         CASE WHEN len(list_filter(list_transform(string_split(coalesce(nullif(trim(CASE WHEN length(regexp_extract(params, '(?:^|[{,])\s*"?targetPageFlow"?\s*:\s*"([^"]*)"', 1)) > 0 THEN regexp_extract(params, '(?:^|[{,])\s*"?targetPageFlow"?\s*:\s*"([^"]*)"', 1) ELSE regexp_extract(params, '(?:^|[{,])\s*"?targetPageFlow"?\s*:\s*([^",}]*)', 1) END), ''), ''), ','), lambda t: trim(t)), lambda t: t <> '')) > 0 THEN list_filter(list_transform(string_split(coalesce(nullif(trim(CASE WHEN length(regexp_extract(params, '(?:^|[{,])\s*"?targetPageFlow"?\s*:\s*"([^"]*)"', 1)) > 0 THEN regexp_extract(params, '(?:^|[{,])\s*"?targetPageFlow"?\s*:\s*"([^"]*)"', 1) ELSE regexp_extract(params, '(?:^|[{,])\s*"?targetPageFlow"?\s*:\s*([^",}]*)', 1) END), ''), ''), ','), lambda t: trim(t)), lambda t: t <> '') END AS target_page_flow
  FROM report_requests
), req_cohort AS (
  SELECT r.request_id, a.* FROM conds r
  JOIN user_visit_action a ON (r.start_date IS NULL OR a.date >= r.start_date) AND (r.end_date IS NULL OR a.date <= r.end_date)
  JOIN user_info u ON a.user_id = u.user_id
   AND coalesce((r.start_age IS NULL OR u.age >= r.start_age) AND (r.end_age IS NULL OR u.age <= r.end_age), false)
), classified AS (
  SELECT *,
         CASE WHEN coalesce(click_category_id <> -1, false) THEN 'click'
              WHEN len(otok) > 0 THEN 'order'
              WHEN len(ptok) > 0 THEN 'pay'
              ELSE 'none' END AS action
  FROM (SELECT *, list_filter(list_transform(string_split(coalesce(order_category_ids, ''), ','), lambda t: trim(t)), lambda t: t <> '') AS otok,
               list_filter(list_transform(string_split(coalesce(pay_category_ids, ''), ','), lambda t: trim(t)), lambda t: t <> '') AS ptok
        FROM req_cohort)
), exploded AS (
  SELECT request_id, action, unnest(cats) AS category_id FROM (
    SELECT *, CASE action
        WHEN 'click' THEN [click_category_id]
        WHEN 'order' THEN list_transform(otok, lambda t: CAST(t AS BIGINT))
        WHEN 'pay' THEN list_transform(ptok, lambda t: CAST(t AS BIGINT))
        ELSE CAST([] AS BIGINT[]) END AS cats
    FROM classified)
), counts AS (
  SELECT request_id, category_id,
         count(*) FILTER (WHERE action = 'click') AS click_count,
         count(*) FILTER (WHERE action = 'order') AS order_count,
         count(*) FILTER (WHERE action = 'pay') AS pay_count
  FROM exploded GROUP BY request_id, category_id
)
SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY click_count DESC, order_count DESC,
                                           pay_count DESC, CAST(category_id AS VARCHAR)) AS INTEGER) AS rank,
       category_id, click_count, order_count, pay_count
FROM counts QUALIFY rank <= 10
