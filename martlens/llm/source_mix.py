"""Mixing sources to target shares by pivotal dependent rounding.

Every document of a source should appear target / source size times, which is
seldom a whole number. The whole part is given to each document; the
fractional parts are settled in pairs. Of two documents, one gains and the
other loses the same number of words until one has a whole number of copies,
and chance decides which way, so that neither's expectation changes. The words
taken from the source stay the same in every step, and only one fraction is
left to round in the end: a source misses its target by less than one document.

Documents are settled in small groups, each leaving one open fraction; these
meet in a tree of further groups. No group grows with the data, and a source
that holds most rows simply has more groups. Only ids and sizes are shuffled.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from martlens.llm.lineage import checkpointed

#: Words are runs of anything but ASCII white space.
WORDS = r"[^\x20\x09-\x0D]+"
SETTLED = "id long, source string, size long, source_size long, target double, part int, whole int, open double, row long"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_copies: int = 3) -> DataFrame:
    """(source, source_size, target) from one row per source with its ``source_size``.

    Sources take ``weights`` in turn, by code point with null last, and share
    the total size by weight. No target exceeds ``most_copies`` times its
    source; the excess goes to the others by weight. Ordered by how little
    weight a source's ceiling allows, the full ones come first, so one pass
    of running sums finds them all.
    """
    n = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (n % len(weights)) + 1).cast("double"))
    ceiling = F.col("source_size").cast("double") * most_copies
    order = W.orderBy(ceiling / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest, everything = (
        order.rowsBetween(W.unboundedPreceding, -1), order.rowsBetween(0, W.unboundedFollowing), W.partitionBy()
    )
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(ceiling).over(before), F.lit(0.0))
    level = weighed.withColumn("level", left / F.sum("weight").over(rest)).withColumn("full", F.col("level") * F.col("weight") >= ceiling)
    shared = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)  # the first open source has the true level
    return level.select("source", "source_size", F.when(F.col("full"), ceiling).otherwise(shared * F.col("weight")).alias("target"))


def settle(sizes: np.ndarray, parts: np.ndarray, random: np.random.Generator) -> tuple[np.ndarray, int | None]:
    """Rounds ``parts`` (each in 0..1) in pairs, keeping the sum of size * part; returns them and who is left open."""
    parts, chances = parts.copy(), random.random(len(parts))
    held = None
    for i in np.flatnonzero((parts > 0) & (parts < 1)).tolist():
        if held is None:
            held = i
            continue
        a, b = sizes[held], sizes[i]
        up = min(a * (1 - parts[held]), b * parts[i])
        down = min(a * parts[held], b * (1 - parts[i]))
        if chances[i] * (up + down) < down:  # the held one gains
            filled, emptied = a * (1 - parts[held]) <= up, b * parts[i] <= up
            parts[held] = 1.0 if filled else parts[held] + up / a
            parts[i] = 0.0 if emptied else parts[i] - up / b
        else:
            emptied, filled = a * parts[held] <= down, b * (1 - parts[i]) <= down
            parts[held] = 0.0 if emptied else parts[held] - down / a
            parts[i] = 1.0 if filled else parts[i] + down / b
        held = next((x for x in (held, i) if 0 < parts[x] < 1), None)
    return parts, held


def mixed(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
    weights: tuple[int, ...] = (1, 2, 3), most_copies: int = 3, seed: int = 17, group_rows: int = 2000, fan_in: int = 64,
    row_key: str | None = None,
) -> DataFrame:
    """How often the mix takes each document: its id, ``size`` in words, ``source_size``, ``target`` and ``copies``.

    Null and empty texts have size 0 and 0 copies. Repeated rows count each
    for itself. The same rows and ``seed`` give the same mix, however they
    are partitioned. An empty table gives an empty result. ``row_key`` names a
    column of unique longs to return as well; with it, null and repeated ids are spread
    over groups like all others.
    """
    rows = checkpointed(
        docs.select(
            F.col(doc_id).cast("long").alias("id"),
            F.col(source).alias("source"),
            F.coalesce(F.regexp_count(F.col(text), F.lit(WORDS)), F.lit(0)).cast("long").alias("size"),
            (F.col(row_key) if row_key else F.lit(0)).cast("long").alias("row"),
        )
    )
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_copies)
    targets = targets.withColumnRenamed("source", "of")
    groups = rows.count() // group_rows + 1
    rate = F.least(F.lit(float(most_copies)), F.col("target") / F.col("source_size"))
    level = (
        rows.join(targets, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("rate", F.when(F.col("size") > 0, rate).otherwise(0.0))
        .withColumn("part", F.pmod(F.xxhash64("id", "row", F.lit(seed)), F.lit(groups)).cast("int"))
        .withColumn("whole", F.floor("rate").cast("int"))
        .withColumn("open", F.col("rate") - F.col("whole"))
        .select(*(c.split()[0] for c in SETTLED.split(", ")))
    )

    def settled(last: bool):
        def settle_group(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
            group = group.sort_values(["id", "size", "row"], ignore_index=True)
            random = np.random.default_rng([seed, zlib.crc32(repr(key).encode())])
            parts, held = settle(group["size"].to_numpy(float), group["open"].to_numpy(), random)
            if last and held is not None:
                parts[held] = float(random.random() < parts[held])
            return group.assign(open=parts)

        return settle_group

    done = []
    while True:
        level = checkpointed(level.groupBy("source", "part").applyInPandas(settled(groups == 1), SETTLED))
        whole = F.col("open").isin(0.0, 1.0)
        done.append(level.where(whole))
        if groups == 1:
            break
        groups = -(-groups // fan_in)
        level = level.where(~whole).withColumn("part", F.col("part") % groups)
    out = done[0]
    for more in done[1:]:
        out = out.union(more)
    return out.select(
        F.col("id").alias(doc_id), "size", "source_size", "target", (F.col("whole") + F.col("open")).cast("int").alias("copies"),
        *([F.col("row").alias(row_key)] if row_key else []),
    )
