"""Text quality from how well a text compresses with good and with bad examples at hand.

Two zstandard dictionaries are built, one from passages of good texts and one
from passages of bad ones. A text is compressed with either. What the good
dictionary saves more than the bad one, as a share of the compressed size,
says which examples the text resembles. Long texts are compressed in short
windows, so that the dictionaries matter as much at the end as at the start.

A logistic curve turns that difference into the probability that a text is
good. It also sees how far a text shrinks at all: one that repeats itself
needs neither dictionary, and its difference says little. The curve is fitted
on labelled texts that had no part in the dictionaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlens.llm.lineage import hashed_sample
from martlens.llm.logistic import fit_logistic, sigmoid

#: Bytes of a text that are compressed at a time.
WINDOW = 1024
#: Bytes of the passages that dictionaries are built from, and how many of them one text gives at most.
PASSAGE, PASSAGES = 2048, 2
DICTIONARY_BYTES = 1 << 16
LEVEL = 3


@dataclass
class CompressionClassifier:
    """Dictionaries of bad and good texts, and the calibration: weights of both measures and the intercept."""

    bad: bytes
    good: bytes
    weights: np.ndarray

    def __getstate__(self) -> dict:
        return {"bad": self.bad, "good": self.good, "weights": self.weights}

    @cached_property
    def compressors(self) -> list[zstandard.ZstdCompressor]:
        dictionaries = [zstandard.ZstdCompressionDict(d) for d in (self.bad, self.good)]
        for dictionary in dictionaries:
            dictionary.precompute_compress(level=LEVEL)
        plain = {"write_checksum": False, "write_content_size": False, "write_dict_id": False}
        return [zstandard.ZstdCompressor(level=LEVEL, dict_data=d, **plain) for d in dictionaries]

    def measures(self, text: bytes | None) -> tuple[float, float]:
        """The normalised difference of both compressed sizes, and the smaller one's share of the text, as a logarithm."""
        text = text or b""
        windows = [text[i : i + WINDOW] for i in range(0, len(text), WINDOW)] or [b""]
        bad, good = (sum(len(c.compress(w)) for w in windows) for c in self.compressors)
        return (bad - good) / (bad + good), float(np.log((min(bad, good) + 1) / (len(text) + 9)))

    def scores(self, text: str | Column) -> Column:
        """The probability that ``text`` is good; null counts as empty."""

        @F.pandas_udf("double")
        def score(texts: pd.Series) -> pd.Series:
            measured = np.array([self.measures(t) for t in texts], float).reshape(-1, 2)
            return pd.Series(sigmoid(measured @ self.weights[:-1] + self.weights[-1]))

        return score((F.col(text) if isinstance(text, str) else text).cast("binary"))


def dictionary(passages: list[bytes]) -> bytes:
    """A zstandard dictionary of typical content; too few passages to train one serve as they are."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, passages, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(passages)[:DICTIONARY_BYTES].ljust(8)


def passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Up to PASSAGES stretches of every text, from anywhere in it."""
    for batch in batches:
        found = []
        for text, good in zip(batch["text"], batch["good"]):
            text = text or b""
            starts = np.arange(0, len(text), PASSAGE)
            chosen = np.random.default_rng(len(text)).permutation(starts)[:PASSAGES]
            found += [(text[i : i + PASSAGE], good) for i in chosen]
        yield pd.DataFrame(found, columns=["passage", "good"])


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = 8_000, seed: int = 17) -> CompressionClassifier:
    """Learns from ``docs`` (doc_id, text) and ``labels`` (doc_id and ``label``, 1 for good and 0 for bad).

    ``sample_rows`` labelled texts are used at most, chosen by a hash of their
    id: half for the dictionaries, half for the calibration. Null labels are
    left out. If all labels agree every text gets about the same score, and
    without labels every score is one half.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).cast("int").alias("good"))
    chosen = hashed_sample(known, "doc_id", sample_rows // 2, seed)
    sample = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id")
    teaches = F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.lit(2)) == 0
    taught = sample.where(teaches).select("text", "good").mapInPandas(passages, "passage binary, good int").orderBy("passage").toPandas()
    model = CompressionClassifier(*[dictionary([bytes(p) for p in taught["passage"][taught["good"] == c]]) for c in (0, 1)], np.zeros(3))

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([model.measures(t) for t in batch["text"]], float).reshape(-1, 2)
            yield pd.DataFrame({"difference": found[:, 0], "share": found[:, 1], "good": batch["good"]})

    rows = sample.where(~teaches).select("text", "good").mapInPandas(measured, "difference double, share double, good int")
    rows = rows.orderBy("difference", "share", "good").toPandas()  # sample_rows at most
    model.weights = fit_logistic(rows[["difference", "share"]].to_numpy(float), rows["good"].to_numpy(float), penalty=1e-3)
    return model
