SELECT kafka_partition, kafka_offset, timezone('UTC', broker_time) AS broker_time, value FROM ads_log
QUALIFY row_number() OVER (PARTITION BY kafka_partition, kafka_offset ORDER BY broker_time) = 1
