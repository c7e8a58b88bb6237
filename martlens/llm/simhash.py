"""Near-duplicate documents by SimHash, found through an index of fingerprint bytes.

Two 64-bit fingerprints that differ in at most 3 bits differ in at most 3 of
their 8 bytes, so they agree in at least 5 byte positions. The inverted index
lists fingerprints under the bytes of three positions at once. Eight such
triples suffice: of any 5 positions, 3 lie in the same half of the
fingerprint, and all triples within a half are listed. Pairs that meet in a
list are tallied over all eight positions, those below the guaranteed number
of matches drop out, and the rest are verified bit by bit.

Equal fingerprints are one entry of the index, however many documents share
them. Lists too long for comparing their entries pairwise are linked through
shared midpoints instead, which takes a fixed number of rows per entry and
loses no connection.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.llm.components import connected_components
from martlens.llm.lineage import checkpointed

FINGERPRINT_BYTES = 8
#: Shingles hashed at a time, which bounds memory for texts of any length.
HASHED_AT_ONCE = 1 << 20


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a text as an unsigned integer; 0 if it has no words.

    A-Z count as lower case, words are separated by ASCII white space, and
    every run of ``shingle_words`` words votes with its XXH64 hash (seed 42).
    """
    words = (text or "").encode().lower().split()  # for bytes, both touch ASCII only
    if not words:
        return 0
    last = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, last, HASHED_AT_ONCE):
        hashes = [
            xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), 42)
            for i in range(start, min(last, start + HASHED_AT_ONCE))
        ]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, FINGERPRINT_BYTES), axis=1)
        ones += bits.sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > last).tobytes(), "big")


def with_fingerprint(df: DataFrame, text: str, name: str, shingle_words: int = 3) -> DataFrame:
    """``df`` with the fingerprint of ``text`` as a signed 64-bit column ``name``."""

    @F.pandas_udf("long")
    def signed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(x, shingle_words) for x in texts], np.uint64).view(np.int64))

    return df.withColumn(name, signed(text))


def position_sets(max_bits: int) -> list[tuple[int, ...]]:
    """Byte positions to list a fingerprint under, so that any pair within ``max_bits`` bits meets.

    With up to 3 differing bytes, all triples within either half; beyond
    that, every choice of as many positions as must agree.
    """
    half = FINGERPRINT_BYTES // 2
    if max_bits <= 3:
        return [*combinations(range(half), 3), *combinations(range(half, FINGERPRINT_BYTES), 3)]
    return [*combinations(range(FINGERPRINT_BYTES), FINGERPRINT_BYTES - min(max_bits, FINGERPRINT_BYTES - 1))]


def _mask(positions: tuple[int, ...]) -> int:
    return sum(0xFF << (8 * p) for p in positions)


def _signed(x: int) -> int:
    return x - (1 << 64) if x >= 1 << 63 else x


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 3, compared_pairwise: int = 2000) -> DataFrame:
    """Edges (a, b) that connect all fingerprints at most ``max_bits`` bits apart.

    ``fingerprints`` has distinct values in its column ``fp``. Lists of up to
    ``compared_pairwise`` entries give exactly their pairs; from longer ones
    come edges that join the same fingerprints, perhaps by way of others.
    """
    sets = position_sets(max_bits)
    under = [F.struct(F.lit(i).alias("set"), F.col("fp").bitwiseAND(_signed(_mask(s))).alias("bytes")) for i, s in enumerate(sets)]
    listed = fingerprints.select("fp", F.explode(F.array(*under)).alias("k")).select("fp", "k.*")
    long_lists = checkpointed(listed.groupBy("set", "bytes").count().where(F.col("count") > compared_pairwise).drop("count"))
    ordinary = listed
    if not long_lists.isEmpty():
        ordinary = listed.join(long_lists, ["set", "bytes"], "left_anti")
    left, right = ordinary.withColumnRenamed("fp", "a"), ordinary.withColumnRenamed("fp", "b")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    shared = sum(
        (F.when(differing.bitwiseAND(_signed(_mask((p,)))) == 0, 1).otherwise(0) for p in range(FINGERPRINT_BYTES)), F.lit(0)
    )
    pairs = (
        left.join(right, ["set", "bytes"])
        .where(F.col("a") < F.col("b"))
        .where(shared >= FINGERPRINT_BYTES - max_bits)
        .where(F.bit_count(differing) <= max_bits)
        .select("a", "b")
    )
    if long_lists.isEmpty():
        return pairs
    return pairs.union(_links_by_midpoint(listed.join(long_lists, ["set", "bytes"]), sets, max_bits))


def _links_by_midpoint(listed: DataFrame, sets: list[tuple[int, ...]], max_bits: int) -> DataFrame:
    """Edges for long lists, with a fixed number of rows per entry.

    Two fingerprints at most d bits apart have a midpoint within d // 2 bits
    of one and d - d // 2 of the other. Each entry names all its midpoints,
    changing only bytes that its list leaves open. Under each midpoint the
    nearest entry is within reach of all others, so they link to it.
    """
    near, far = max_bits // 2, max_bits - max_bits // 2
    rows = []
    for i, positions in enumerate(sets):
        free = [b for p in range(FINGERPRINT_BYTES) if p not in positions for b in range(8 * p, 8 * p + 8)]
        rows += [(i, _signed(sum(1 << b for b in flips)), n) for n in range(far + 1) for flips in combinations(free, n)]
    flips = listed.sparkSession.createDataFrame(rows, "set int, flip long, distance int")
    named = listed.join(F.broadcast(flips), "set").select(
        "set", F.col("fp").bitwiseXOR(F.col("flip")).alias("midpoint"), "fp", "distance"
    )
    hubs = named.where(F.col("distance") <= near).groupBy("set", "midpoint").agg(F.min("fp").alias("hub"))
    return named.join(hubs, ["set", "midpoint"]).where("fp <> hub").select(F.col("fp").alias("a"), F.col("hub").alias("b")).distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (long) and ``component_id``, the smallest id linked to it.

    Documents link when their fingerprints differ in at most ``max_bits``
    bits, and links carry on through others. Null, empty and blank texts all
    have fingerprint 0 and link like any other. Rows that repeat an id each
    give a row. A null id never is a component's smallest id unless the
    component has no other. An empty table gives an empty result.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    marked = checkpointed(with_fingerprint(rows, "text", "fp", shingle_words).select("id", "fp"))
    distinct = checkpointed(marked.groupBy("fp").agg(F.min("id").alias("first_id")))
    placed = connected_components(fingerprint_links(distinct.select("fp"), max_bits)).withColumnRenamed("id", "fp")
    of = distinct.join(placed, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    smallest = of.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = of.join(smallest, "component").select("fp", "component_id")
    return marked.join(named, "fp").select(F.col("id").alias(doc_id), F.col("fp").alias("fingerprint"), "component_id")
