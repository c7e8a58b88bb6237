WITH rec AS (
  SELECT * FROM ads_log
  QUALIFY row_number() OVER (PARTITION BY kafka_partition, kafka_offset ORDER BY broker_time) = 1
), fields AS (
  SELECT *, string_split(value, ' ') AS p FROM rec
), clicks AS (
  SELECT kafka_partition, kafka_offset,
         TRY_CAST(p[1] AS BIGINT) AS event_ms,
         DATE '1970-01-01' + CAST(floor(TRY_CAST(p[1] AS BIGINT) / 86400000) AS INTEGER) AS day,
         p[2] AS area, p[3] AS city, p[4] AS user_id, p[5] AS ads_id, broker_time,
         epoch_us(broker_time) // 5000000 AS batch
  FROM fields
  WHERE len(p) >= 5 AND regexp_full_match(p[1], '[0-9]+') AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL
), kept AS (
  SELECT * FROM clicks
  WHERE user_id NOT IN (SELECT user_id FROM ad_blacklist WHERE user_id IS NOT NULL)
), per_batch AS (
  SELECT user_id, day, ads_id, batch, count(*) AS n FROM kept GROUP BY user_id, day, ads_id, batch
), running AS (
  SELECT *, sum(n) OVER (PARTITION BY user_id, day, ads_id ORDER BY batch
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
  FROM per_batch
), bans AS (
  SELECT user_id, batch AS ban_batch, day, ads_id FROM running WHERE total >= 100
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY batch, day, ads_id) = 1
), replayed AS (
  SELECT k.*, (b.ban_batch IS NULL OR k.batch <= b.ban_batch + 1) AS admitted
  FROM kept k LEFT JOIN bans b ON k.user_id = b.user_id
), admitted AS (
  SELECT * FROM replayed WHERE admitted
)
SELECT kafka_partition, kafka_offset, batch, day, user_id, ads_id, admitted FROM replayed
