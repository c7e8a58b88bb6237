"""Shared storage for intermediate results, and other helpers of the corpus operators."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpointed(df: DataFrame) -> DataFrame:
    """``df``, computed once and stored in the session's checkpoint folder.

    The folder is the one named by ``spark.checkpoint.dir``. Only a local
    session without that setting gets a temporary folder of its own.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    context = spark.sparkContext
    if context.getCheckpointDir():
        return
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        folder = tempfile.mkdtemp(prefix="martlens-")
    context.setCheckpointDir(folder)


def unused_name(df: DataFrame, base: str) -> str:
    """A column name starting with ``base`` that ``df`` doesn't have (names compare without case)."""
    taken = {c.lower() for c in df.columns}
    name, n = base, 0
    while name.lower() in taken:
        n += 1
        name = f"{base}_{n}"
    return name


def hashed_sample(df: DataFrame, key: str, rows: int, seed: int = 17) -> DataFrame:
    """About ``rows`` rows of ``df`` and never more than twice that, chosen by a hash of ``key``.

    Tasks drop the other rows before anything is gathered, so a sample of a
    huge table costs a scan. Rows that repeat a key count once.
    """
    share = min(1.0, rows / max(1, df.count()))
    place = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 40))
    return df.where(place < int(share * (1 << 40)) + 1).dropDuplicates([key]).limit(2 * rows)
