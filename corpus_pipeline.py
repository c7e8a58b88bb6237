"""Prepares a document corpus for training, one stage after another.

Each stage takes the session, the documents its predecessor kept and the
folder of the tables, and returns the documents that go on. The last stage
returns token counts and checksums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.llm import queries, secret_scan, simhash, source_mix
from martlens.llm.lineage import ensure_checkpoint_dir, unused_name
from martlens.session import fresh_location


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below one half."""
    return docs.where(queries.toxicity_model(spark, sf_dir, docs).scores("text") < 0.5)


def with_row_key(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a unique number per row, and its column's name; ids can be null or repeat.

    They are stored, so that a row keeps its number however often it is read.
    """
    ensure_checkpoint_dir(spark)
    key, path = unused_name(docs, "row_key"), fresh_location(spark, "keyed")
    docs.withColumn(key, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path), key


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id."""
    keyed, key = with_row_key(spark, docs)
    found = simhash.near_duplicates(keyed, key, shingle_words=3, max_bits=3).select(key, "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(key).alias("key"))
    firsts = found.join(keyed.select(key, "doc_id"), key).groupBy("component_id").agg(F.min(order).alias("first"))
    return keyed.join(firsts.select(F.col("first.key").alias(key)), key, "left_semi").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials replaced by a note."""
    clean = docs.withColumn("text", secret_scan.redacted("text"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it, so that sources meet their target weights."""
    keyed, key = with_row_key(spark, docs)
    copies = unused_name(keyed, "copies")
    taken = source_mix.mixed(keyed, row_key=key).where("copies > 0").select(key, F.col("copies").alias(copies))
    repeated = keyed.join(taken, key).withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies))))
    return repeated.select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token counts and checksums of what is left."""
    return queries.token_digests(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source_mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is stored in the shared folder before the next stage reads it."""
    ensure_checkpoint_dir(spark)
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_location(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
