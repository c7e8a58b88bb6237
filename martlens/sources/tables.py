"""Reading the shop's tables with their fixed schemas.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of part
files), or in the catalog. Reading through an explicit schema keeps column
pruning and predicate pushdown intact: only the columns a query selects reach
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table under ``root`` and bind it to its schema.

    A root written ``catalog:<database>`` reads the catalog table of that
    name instead, such as one that the ingestion jobs loaded; its day
    partitions then serve reports with date bounds.
    """
    if root.startswith("catalog:"):
        return read_catalog_table(spark, f"{root.removeprefix('catalog:')}.{name}", name)
    schema = TABLES[name]
    df = spark.read.schema(schema).parquet(table_path(root, name))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_catalog_table(spark: SparkSession, qualified_name: str, name: str) -> DataFrame:
    """Read a catalog table (for example ``shop.user_visit_action``) with a fixed schema."""
    schema = TABLES[name]
    df = spark.table(qualified_name)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
