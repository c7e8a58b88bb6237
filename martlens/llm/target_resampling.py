"""Drawing documents that resemble a target corpus, by importance resampling.

A document's features are its words and runs of consecutive words, hashed into
a fixed number of buckets. Every bucket has a gain: the logarithm of its share
in the target texts over its share in all documents. A document's weight is
the sum of its features' gains. Adding Gumbel noise to the weights and taking
the highest draws documents without replacement, with chances in proportion to
how much likelier the target makes them.

Texts are read as UTF-8 bytes. One table of 256 bytes lower-cases ASCII letters
and blanks separators, so splitting at blanks yields the words, and a checksum
continued from one word to the next names longer runs without joining them.
Each task adds up its own counts, and only one number per bucket is shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from martlens.llm.lineage import checkpointed

#: Digits, ASCII letters (lower-cased) and all bytes of other characters form words; the rest separates them.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
#: Gains and noise are in thousandths.
UNIT = 1000


def run_checksums(text: bytes | None, longest: int) -> tuple[int, list[int]]:
    """The number of words, and the CRC-32 of every run of 1 to ``longest`` words joined by one blank."""
    words = (text or b"").translate(WORD_BYTES).split()
    sums = list(map(crc32, words))
    found = sums.copy()
    following = [b" " + w for w in words] if longest > 1 else []
    for length in range(1, longest):
        sums = list(map(crc32, following[length:], sums))
        found += sums
    return len(words), found


def bucket_counts(texts: DataFrame, text: str, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = Counter()
        for batch in batches:
            for t in batch["text"]:
                for checksum, n in Counter(run_checksums(t, longest)[1]).items():
                    total[checksum % buckets] += n
        yield pd.DataFrame({"bucket": list(total), "n": list(total.values())}, dtype="int64")

    rows = texts.select(F.col(text).cast("binary").alias("text")).mapInPandas(count, "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for bucket, n in rows.groupBy("bucket").agg(F.sum("n")).collect():  # one row per bucket
        counts[bucket] = n
    return counts


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """floor(1000 ln) of each bucket's share in the target over its share in the source, every bucket counted once more."""
    more, most = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(UNIT * math.log((t + 1) * more / ((s + 1) * most))) for t, s in zip(target.tolist(), source.tolist())], np.int64)


def gumbel_noise(key: Column, seed: int) -> Column:
    """Noise that the seed and ``key`` decide, in thousandths."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    return F.floor(-UNIT * F.log(-F.log((drawn.cast("double") + 0.5) / float(1 << 32))))


def ranked(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``rows`` with their place in ``order``, from 1, as column ``name``.

    The rows are sorted over all tasks and stored; a place is the number of
    rows in earlier partitions plus the place within, so no task sees them all.
    """
    stored = checkpointed(rows.orderBy(*order).withColumn(name, F.monotonically_increasing_id()))
    part = F.shiftright(name, 33)
    before = F.sum("n").over(W.orderBy("part").rowsBetween(W.unboundedPreceding, -1))
    starts = stored.groupBy(part.alias("part")).agg(F.count("*").alias("n")).select("part", F.coalesce(before, F.lit(0)).alias("start"))
    place = F.col("start") + F.col(name).bitwiseAND((1 << 33) - 1) + 1
    return stored.join(F.broadcast(starts), part == F.col("part")).withColumn(name, place).select(*stored.columns)  # a row per partition


def resampled(
    docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000, least_words: int = 20,
    seed: int = 2024, doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """All documents with ``n_features``, ``weight``, ``score`` and, for those drawn, their ``rank`` from 1.

    ``percent`` of the documents with ``least_words`` words or more are drawn,
    those with the highest scores; ties go to the smaller id. Null texts, of
    documents or of ``target``, have no words. Repeated rows count, score and
    rank each for itself. An empty target favours rare features; an empty
    table gives an empty result.
    """
    gains = bucket_gains(bucket_counts(target, text, longest, buckets), bucket_counts(docs, text, longest, buckets))

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        found = [run_checksums(t, longest) for t in texts]
        weights = [int(gains[np.array(sums, np.int64) % buckets].sum()) for _, sums in found]
        return pd.DataFrame({"n_words": [n for n, _ in found], "n_features": [len(s) for _, s in found], "weight": weights}, dtype="int64")

    weighed = docs.select(F.col(doc_id), weigh(F.col(text).cast("binary")).alias("w")).select(doc_id, "w.*")
    scored = checkpointed(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col(doc_id), seed)))
    takes_part = F.col("n_words") >= least_words
    drawn = percent * scored.where(takes_part).count() // 100
    places = ranked(scored.where(takes_part), [F.desc("score"), F.col(doc_id)], "rank")
    places = places.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = scored.where(~takes_part).withColumn("rank", F.lit(None).cast("long"))
    return places.unionByName(rest).select(doc_id, "n_features", "weight", "score", "rank")
