WITH rec AS (
  SELECT * FROM ads_log
  QUALIFY row_number() OVER (PARTITION BY kafka_partition, kafka_offset ORDER BY broker_time) = 1
), fields AS (
  SELECT *, string_split(value, ' ') AS p FROM rec
)
SELECT kafka_partition, kafka_offset, value,
       CASE WHEN coalesce(len(p), 0) < 5 THEN 'too_few_fields' ELSE 'bad_time' END AS reason
FROM fields
WHERE NOT (coalesce(len(p), 0) >= 5 AND regexp_full_match(p[1], '[0-9]+') AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL)
