"""Simple stages of the click topic, each with an exactly-once output.

* ``run_dedup``: distinct records, bad lines included.
* ``run_parse``: typed clicks, with unparseable lines written aside.
* ``run_drop_listed``: typed clicks of users who aren't on a blacklist, which
  is read anew for every micro-batch.

Each runs until the available input is processed. Progress sits next to the
output, so a rerun resumes where the last one stopped. A record delivered again
is dropped while Spark remembers it, for ``REMEMBERED`` of arrival time; a
partition may lag as long without losing anything.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.operators import ads
from martlens.schemas import ADS_LOG
from martlens.sources import sinks

REMEMBERED = "7 days"
CLICKS = "kafka_partition int, kafka_offset long, batch long, event_ms long, day date, area string, city string, user_id string, ads_id string"
CLICK_COLUMNS = [part.split()[0] for part in CLICKS.split(", ")]
REJECTS = "kafka_partition int, kafka_offset long, value string, reason string"


def distinct_records(stream: DataFrame) -> DataFrame:
    """``stream`` without records that were delivered before."""
    return stream.withWatermark("broker_time", REMEMBERED).dropDuplicatesWithinWatermark(ads.RECORD_KEY)


def read_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What a stream has stored so far; no rows before its first."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def run_dedup(stream: DataFrame, out: str) -> None:
    """Store each distinct record."""
    sinks.finish([sinks.stored_stream(distinct_records(stream), f"{out}/records")])


def read_records(spark: SparkSession, out: str) -> DataFrame:
    return read_stored(spark, f"{out}/records", ADS_LOG)


def run_parse(stream: DataFrame, out: str, start_after: DataFrame | None = None) -> None:
    """Store typed clicks and, aside, the rejected lines with their reason.

    ``start_after`` holds the newest offset of each partition when the stage
    should ignore what came before its first start. Those offsets are stored
    with the output, and later starts go by them.
    """
    if start_after is not None:
        start_after.write.mode("ignore").parquet(f"{out}/start_after")
        marks = stream.sparkSession.read.parquet(f"{out}/start_after").select("kafka_partition", F.col("kafka_offset").alias("mark"))
        new = F.col("mark").isNull() | (F.col("kafka_offset") > F.col("mark"))
        stream = stream.join(F.broadcast(marks), "kafka_partition", "left").where(new).select(*stream.columns)  # a row per partition
    clicks = distinct_records(ads.parse_lines(stream)).select(*CLICK_COLUMNS)
    sinks.finish([sinks.stored_stream(clicks, f"{out}/clicks"), sinks.stored_stream(ads.reject_lines(stream), f"{out}/rejects")])


def read_parsed(spark: SparkSession, out: str) -> DataFrame:
    return read_stored(spark, f"{out}/clicks", CLICKS)


def read_rejects(spark: SparkSession, out: str) -> DataFrame:
    """The rejected lines; those delivered again are equal and read once."""
    return read_stored(spark, f"{out}/rejects", REJECTS).distinct()


def run_drop_listed(stream: DataFrame, blacklist: Callable[[], DataFrame], out: str) -> None:
    """Store typed clicks of unlisted users; ``blacklist`` is called for every micro-batch."""

    def handle(clicks: DataFrame, batch_id: int) -> None:
        sinks.upsert_by_key(ads.drop_listed_users(clicks, blacklist()), f"{out}/unlisted", batch_id)

    clicks = distinct_records(ads.parse_lines(stream)).select(*CLICK_COLUMNS)
    query = clicks.writeStream.foreachBatch(handle).option("checkpointLocation", f"{out}/checkpoint")
    sinks.finish([query.trigger(availableNow=True).start()])


def read_unlisted(spark: SparkSession, out: str) -> DataFrame:
    """Clicks of unlisted users; a retried micro-batch may have stored some twice."""
    return read_stored(spark, f"{out}/unlisted", CLICKS).distinct()
