WITH steps AS (
  SELECT page_id, lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS next_page
  FROM user_visit_action
), pairs AS (
  SELECT * FROM (VALUES (1, 1, 2), (2, 2, 3), (3, 3, 4), (4, 4, 5), (5, 5, 6), (6, 6, 7)) t(position, from_page, to_page)
)
SELECT CAST(p.position AS INTEGER) AS position, CAST(p.from_page AS BIGINT) AS from_page, CAST(p.to_page AS BIGINT) AS to_page,
       (SELECT count(*) FROM steps s WHERE s.page_id = p.from_page) AS visits,
       (SELECT count(*) FROM steps s WHERE s.page_id = p.from_page AND s.next_page = p.to_page) AS jumps,
       CASE WHEN (SELECT count(*) FROM steps s WHERE s.page_id = p.from_page) > 0 THEN
         CAST((SELECT count(*) FROM steps s WHERE s.page_id = p.from_page AND s.next_page = p.to_page) AS DOUBLE)
         / (SELECT count(*) FROM steps s WHERE s.page_id = p.from_page) END AS rate
FROM pairs p
