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
  SELECT r.request_id, a.* FROM (SELECT * FROM conds WHERE target_page_flow IS NOT NULL) r
  JOIN user_visit_action a ON (r.start_date IS NULL OR a.date >= r.start_date) AND (r.end_date IS NULL OR a.date <= r.end_date)
  JOIN user_info u ON a.user_id = u.user_id
   AND coalesce((r.start_age IS NULL OR u.age >= r.start_age) AND (r.end_age IS NULL OR u.age <= r.end_age), false)
), steps AS (
  SELECT request_id, page_id,
         lead(page_id) OVER (PARTITION BY request_id, session_id ORDER BY action_time, page_id) AS next_page
  FROM req_cohort
), flow AS (
  SELECT request_id, CAST(f.page AS BIGINT) AS page, f.i AS i
  FROM conds, unnest(target_page_flow) WITH ORDINALITY AS f(page, i)
  WHERE target_page_flow IS NOT NULL
), pairs AS (
  SELECT a.request_id, CAST(a.i AS INTEGER) AS position, a.page AS from_page, b.page AS to_page
  FROM flow a JOIN flow b ON a.request_id = b.request_id AND b.i = a.i + 1
), visits AS (
  SELECT request_id, page_id, count(*) AS visits FROM steps GROUP BY ALL
), jumps AS (
  SELECT request_id, page_id, next_page, count(*) AS jumps FROM steps WHERE next_page IS NOT NULL GROUP BY ALL
)
SELECT p.request_id, p.position, p.from_page, p.to_page,
       coalesce(v.visits, 0) AS visits, coalesce(j.jumps, 0) AS jumps,
       CASE WHEN coalesce(v.visits, 0) > 0 THEN CAST(coalesce(j.jumps, 0) AS DOUBLE) / v.visits END AS rate
FROM pairs p
LEFT JOIN visits v ON v.request_id = p.request_id AND v.page_id = p.from_page
LEFT JOIN jumps j ON j.request_id = p.request_id AND j.page_id = p.from_page AND j.next_page = p.to_page
