"""The ad-click topic as a streaming DataFrame.

Both sources yield the same four columns: ``kafka_partition``,
``kafka_offset``, ``broker_time`` (arrival) and the text ``value``. The
Kafka source needs the Spark Kafka connector on the classpath; the file
source replays stored records (Parquet files of those columns), oldest file
first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.schemas import ADS_LOG


def read_kafka_click_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = "ads_log",
    starting_offsets: str = "earliest",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to the click topic. ``starting_offsets="latest"`` ignores earlier records."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    raw = reader.load()
    return raw.select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("broker_time"),
        F.col("value").cast("string").alias("value"),
    )


def read_file_click_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Replay stored click records from Parquet files under ``path`` (a folder or glob)."""
    reader = spark.readStream.schema(ADS_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def highest_offsets(records: DataFrame) -> DataFrame:
    """The newest offset of every partition."""
    return records.groupBy("kafka_partition").agg(F.max("kafka_offset").alias("kafka_offset"))
