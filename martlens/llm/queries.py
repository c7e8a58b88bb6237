"""The operators applied to whole corpus tables, one function per report.

Each takes the session and the folder that holds the tables as Parquet.
"""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.llm import (
    bpe, centroid_clusters, main_text, quality, secret_scan, shuffled_shards, simhash, source_mix, target_resampling, top_scores,
    toxicity, vector_links,
)
from martlens.llm.lineage import ensure_checkpoint_dir
from martlens.session import fresh_location


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def toxicity_model(spark: SparkSession, tables: str, docs: DataFrame) -> toxicity.ToxicityModel:
    """A model of ``docs`` that never sees the labels of held-out ids."""
    labels = read(spark, tables, "labels")
    return toxicity.train(docs, labels.where(~held_out(F.col("doc_id"))))


def held_out(doc_id):
    """A fifth of all ids, by their checksum, is kept for measuring."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's toxicity, and whether its label was held out."""
    docs = read(spark, tables, "documents")
    score = toxicity_model(spark, tables, docs).scores("text")
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and positions of credentials in every document; the checksum covers those that the base rules find."""
    found = read(spark, tables, "documents").select("doc_id", secret_scan.secret_spans("text").alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = [rule.kind for rule in secret_scan.BASE_RULES]
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in base],
        F.sha2(listed(F.filter("found", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        listed("found").alias("spans"),
    )


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    mix = source_mix.mixed(read(spark, tables, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def linked_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return vector_links.linked_vectors(read(spark, tables, "embeddings"))


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_scores.top_scores(read(spark, tables, "embeddings"), F.col("vec_id") % 50 == 0)


def document_tokens(spark: SparkSession, tables: str, tokenizer_path: str | None = None) -> DataFrame:
    """Token counts and checksums of every document's ids and decoded text.

    The tokenizer defaults to ``byte_bpe_50k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    return token_digests(read(spark, tables, "documents"), tokenizer_path)


def token_digests(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    path = tokenizer_path or str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")
    tokens = docs.select("doc_id", bpe.encoded(docs, "text", path).alias("t"))
    return tokens.select(
        "doc_id",
        (F.octet_length("t.token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("t.token_ids", 256).alias("ids_sha256"),
        F.sha2("t.decoded", 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents shuffled and written into 24 shards, with each one's place."""
    ensure_checkpoint_dir(spark)
    docs = read(spark, tables, "documents")
    stored = shuffled_shards.write_shuffled_shards(docs, fresh_location(spark, "shards"), ["doc_id", "text"], 24)
    text = F.coalesce("text", F.lit(""))
    return stored.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    pages = main_text.with_main_text(read(spark, tables, "pages"), "text")
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash fingerprints and near-duplicate groups of all documents."""
    found = simhash.near_duplicates(read(spark, tables, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def embedding_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding's cluster of eight, its distance, and how tight the clusters are."""
    found = centroid_clusters.clustered(read(spark, tables, "embeddings"))
    digest = lambda centroid: hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
    about = [(i, t, sum(found.inertia), digest(c)) for i, (t, c) in enumerate(zip(found.inertia, found.centroids))]
    clusters = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.vectors.withColumnRenamed("id", "vec_id").join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's quality, and whether its label was held out."""
    docs, labels = read(spark, tables, "documents"), read(spark, tables, "labels")
    model = quality.train(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.scores("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def benchmark_like_documents(spark: SparkSession, tables: str) -> DataFrame:
    """A tenth of the documents drawn by how much they resemble the benchmark's texts."""
    return target_resampling.resampled(read(spark, tables, "documents"), read(spark, tables, "benchmark"))
