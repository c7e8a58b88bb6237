"""Shuffling a corpus into shards with two passes over external storage.

The first pass scatters records by a seeded hash into buckets that fit in
memory. The second puts each bucket into a random order (a Fisher-Yates
shuffle) and writes it. Buckets follow one another, so a record's place in the
whole order is its bucket's start plus its place within, and shards are equal
stretches of that order: their row counts differ by one at most. A bucket's
size depends on the setting alone, not on how the data are keyed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from martlens.llm.lineage import checkpointed, unused_name


def write_shuffled_shards(
    df: DataFrame, path: str, spread_by: list[str], shards: int, seed: int = 17, bucket_bytes: int = 16 << 20
) -> DataFrame:
    """Writes ``df`` in random order as ``shards`` folders of Parquet files below ``path``; returns them as read back.

    Two columns are added: ``shard`` and ``slot``, the place within the
    shard, without gaps from 0 (with a number appended if ``df`` has such
    names). ``spread_by`` names string, binary or plain columns that tell
    records apart; rows equal in all of them share a bucket. The order
    depends on the seed and the rows, not on their partitions. An empty table
    writes no row.
    """
    shard, slot, bucket, order, record = (unused_name(df, c) for c in ("shard", "slot", "bucket", "order", "record"))
    kinds = dict(df.dtypes)
    weights = [F.coalesce(F.octet_length(c), F.lit(0)) for c in df.columns if kinds[c] in ("string", "binary")]
    total = df.select(sum(weights, F.lit(64)).cast("long").alias("size")).agg(F.sum("size"), F.count("*")).first()
    buckets, rows = (total[0] or 0) // bucket_bytes + 1, total[1]

    spread = F.xxhash64(*spread_by, F.lit(seed))
    scattered = df.withColumn(order, spread).withColumn(bucket, F.pmod(order, F.lit(buckets)).cast("int"))
    counts = scattered.groupBy(bucket).count()
    start = F.sum("count").over(W.orderBy(bucket).rowsBetween(W.unboundedPreceding, -1))
    starts = checkpointed(counts.select(bucket, F.coalesce(start, F.lit(0)).alias("start")))

    least, more = divmod(rows, shards)  # the first ``more`` shards hold one row more
    place, longer = F.col("start") + F.col("pos"), more * (least + 1)
    in_longer = place < longer
    shuffled = (
        scattered.repartitionById(buckets, bucket)  # a task for each bucket
        .sortWithinPartitions(bucket, order, *spread_by)
        .groupBy(bucket)
        .agg(F.shuffle(F.collect_list(F.struct(*df.columns)), seed).alias(record))
        .join(F.broadcast(starts), bucket)
        .select("start", F.posexplode(record).alias("pos", record))
        .select(
            f"{record}.*",
            F.when(in_longer, F.floor(place / (least + 1))).otherwise(more + F.floor((place - longer) / max(least, 1))).cast("int").alias(shard),
            F.when(in_longer, place % (least + 1)).otherwise((place - longer) % max(least, 1)).cast("long").alias(slot),
        )
    )
    shuffled.write.partitionBy(shard).parquet(path)
    stored = shuffled.schema
    return df.sparkSession.read.schema(stored).parquet(path).select(*stored.fieldNames())
