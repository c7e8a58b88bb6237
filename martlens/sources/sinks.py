"""Writing results: table replacement, relational appends, stored streams and upserts.

A replaced table is a catalog view that moves on to a new folder, so readers
see one copy and nothing a caller names is ever deleted.

Streams keep their state in Spark. What they store are Parquet tables: rows
that never change come from Spark's file sink, and running values from
``upsert_by_key``, which adds only the changed ones.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH_COL = "batch_id"
VERSION_COL = "version"


def replace_table(df: DataFrame, name: str, location: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the catalog table ``name`` with the rows of ``df``; returns the table as a plain read sees it.

    The rows go to a new folder under ``location`` and the name, a catalog
    view, then points there in one step. Readers always see one whole copy, a
    failed write leaves the previous one, and no file is deleted: expiring
    old folders is up to the storage's retention policy.
    """
    spark = df.sparkSession
    path = f"{location.rstrip('/')}/{VERSION_COL}-{time.time_ns()}"
    df.write.partitionBy(*partition_by).parquet(path)
    # Values of partition columns are read back as the types they look like.
    columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" if f.name in partition_by else f"`{f.name}`" for f in df.schema)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM parquet.`{path}`")
    return spark.table(name)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    df.write.jdbc(url, table, mode="append", properties=properties)


def append_rows(df: DataFrame, target: str, jdbc_properties: dict[str, str] | None = None,
                table: str | None = None, batch_size: int = 1000) -> None:
    """Append ``df`` to a relational table (``jdbc:`` URL) or to a Parquet table path.

    Write errors propagate to the caller; nothing is swallowed.
    """
    if target.startswith("jdbc:"):
        if not table:
            raise ValueError("a JDBC target needs a table name")
        props = dict(jdbc_properties or {})
        props.setdefault("batchsize", str(batch_size))
        write_jdbc(df, target, table, props)
    else:
        df.write.mode("append").parquet(target)


def stored_stream(rows: DataFrame, path: str, trigger: dict | None = None, partition_by: str | None = None) -> StreamingQuery:
    """Start storing a stream's rows under ``path``, each exactly once; progress is kept beside them.

    Without ``trigger`` the query stops after what is available now.
    """
    writer = rows.writeStream.format("parquet").option("checkpointLocation", f"{path}-checkpoint")
    writer = writer.partitionBy(partition_by) if partition_by else writer
    return writer.trigger(**(trigger or {"availableNow": True})).start(path)


def finish(queries: Sequence[StreamingQuery]) -> None:
    """Wait for queries that stop by themselves; raises what made one fail."""
    for query in queries:
        query.awaitTermination()


def make_folder(spark: SparkSession, path: str, schema: str, partition_by: str) -> None:
    """Make sure that a partitioned table's folder exists, for streams that follow it from its first row."""
    spark.createDataFrame([], schema).write.mode("append").partitionBy(partition_by).parquet(path)


def upsert_by_key(changed: DataFrame, path: str, batch_id: int) -> None:
    """Store the rows that a micro-batch changed, laid out by day.

    ``latest_per_key`` and ``latest_groups`` read the newest values. A retried
    micro-batch stores equal rows under the same number, which changes nothing.
    """
    changed.withColumn(BATCH_COL, F.lit(int(batch_id)).cast("long")).write.mode("append").partitionBy("day").parquet(path)


def latest_per_key(versions: DataFrame, keys: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """The value columns of the newest batch for each key (an upsert read)."""
    latest = versions.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.col(BATCH_COL)).alias("v")
    )
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in value_cols])


def latest_groups(versions: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Rows of the newest batch that wrote each group (replace-by-group read)."""
    newest = versions.groupBy(*group_keys).agg(F.max(BATCH_COL).alias("__newest"))
    joined = versions.distinct().join(newest, list(group_keys))
    return joined.where(F.col(BATCH_COL) == F.col("__newest")).drop("__newest", BATCH_COL)


def key_value_view(df: DataFrame, key: Column, field: Column, value: Column) -> DataFrame:
    """Rows laid out as (key, field, value) text for a key-value serving store."""
    return df.select(
        key.cast("string").alias("key"), field.cast("string").alias("field"), value.cast("string").alias("value")
    )
