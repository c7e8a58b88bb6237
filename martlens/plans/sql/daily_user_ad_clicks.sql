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
)
SELECT day, user_id, ads_id, count(*) AS click_count FROM clicks GROUP BY day, user_id, ads_id
