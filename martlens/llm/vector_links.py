"""Near-duplicate vectors by NN-descent on a neighbour graph.

Every distinct vector keeps a list of its nearest neighbours so far. The first
lists come from small baskets of vectors on the same side of random planes.
Then, round by round, the neighbours of each vector, and the vectors that have
it as a neighbour, are introduced to each other, since neighbours of
neighbours are likely neighbours. Recall is audited against a full search for a
sample. While it falls short, new baskets and further rounds follow, and in the
end a comparison of all vectors with each other.

A list that is full of links (pairs at or above the wanted cosine) is saturated:
there are probably more. It may grow to twice its length in every round, for
links alone, so a dense group doesn't crowd out the weaker ones. Each comparison
also joins all vectors that its links connect. The joins define
components, and within each component all vectors are compared in blocks, which
makes its link counts exact however dense it is. Equal vectors count as one
until the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from martlens.llm.components import connected_components
from martlens.llm.lineage import checkpointed, hashed_sample

BASKET_ROWS, TABLES = 256, 4
#: Neighbours of one vector that are introduced to each other at a time, and how many of them one task gets.
INTRODUCED, CROWD = 64, 4096
COMPARED_BLOCK = 2048
#: Where ``joined`` is set, links connect ``a`` with ``b``; other edges belong to the list of ``a``.
EDGES = "a long, b long, cosine float, joined boolean"


def unit_vectors(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """(id, unit) with ``unit`` the vector at length 1 as packed doubles; rows that can't have a cosine are left out."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(vector).cast("array<double>").alias("v")).where(finite & F.col(vec_id).isNotNull())
    width = rows.agg(F.max(F.size("v"))).first()[0] or 0

    def scale(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.array([np.pad(v, (0, width - len(v))) for v in batch["v"]], float).reshape(len(batch), width)
            largest = np.abs(x).max(1, initial=0)
            told = largest > 0
            x = x[told] / largest[told, None]
            x /= np.linalg.norm(x, axis=1)[:, None]
            yield pd.DataFrame({"id": batch["id"][told], "unit": [row.tobytes() for row in x + 0.0]})

    return rows.mapInPandas(scale, "id long, unit binary")


def _matrix(packed: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(packed)).reshape(len(packed), -1)


def _edges(a: np.ndarray, b: np.ndarray, cosine: np.ndarray | float, joined: bool) -> pd.DataFrame:
    return pd.DataFrame({"a": a, "b": b, "cosine": np.float32(cosine), "joined": joined})


def _joins(ids: np.ndarray, linked: np.ndarray) -> pd.DataFrame:
    """An edge from every row that has links to the smallest id that they reach from it."""
    least, rest = ids.copy(), linked.any(1)
    while rest.any():
        reached = new = np.arange(len(ids)) == rest.argmax()
        while new.any():
            new = linked[new].any(0) & ~reached
            reached = reached | new
        least[reached] = ids[reached].min()
        rest &= ~reached
    moved = least != ids
    return _edges(ids[moved], least[moved], 1, True)


def _compared(ids: np.ndarray, x: np.ndarray, k: int, longest: int, floor: np.ndarray, min_cosine: float) -> list[pd.DataFrame]:
    """The ``k`` nearest others of each row, up to ``longest`` if they are links, above its ``floor``, and the joins by all links."""
    cosines = x @ x.T
    np.fill_diagonal(cosines, -2)
    best = np.argsort(-cosines, axis=1)[:, : min(longest, len(ids) - 1)]
    values = np.take_along_axis(cosines, best, 1).astype(np.float32)
    row, column = np.nonzero((values > floor[:, None]) & ((np.arange(best.shape[1]) < k) | (values >= min_cosine)))
    found = [_edges(ids[row], ids[best[row, column]], values[row, column], False)]
    linked = cosines >= min_cosine
    return [*found, _joins(ids, linked)] if linked.any() else found


def _concat(parts: list[pd.DataFrame]) -> pd.DataFrame:
    none = np.zeros(0, np.int64)
    return pd.concat([p for p in parts if len(p)] or [_edges(none, none, np.zeros(0), False)])


def first_neighbours(units: DataFrame, count: int, k: int, min_cosine: float, seed: int) -> DataFrame:
    """Edges between vectors that share a basket in one of several random partitions."""
    bits = max(0, int(np.ceil(np.log2(max(1, count / BASKET_ROWS)))))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = _matrix(batch["unit"])
            planes = np.random.default_rng(seed).standard_normal((TABLES, x.shape[1], bits))
            for table in range(TABLES):
                side = ((x @ planes[table]) > 0) @ (1 << np.arange(bits, dtype=np.int64)) if bits else np.zeros(len(x), np.int64)
                yield pd.DataFrame({"table": table, "basket": side, "id": batch["id"], "unit": batch["unit"]})

    dealt = units.mapInPandas(deal, "table int, basket long, id long, unit binary")
    sizes = dealt.groupBy("table", "basket").agg(F.count("*").alias("size"))
    parts = F.ceil(F.col("size") / (2 * BASKET_ROWS))  # a crowded basket is dealt into several

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        ids = group["id"].to_numpy()
        return _concat(_compared(ids, _matrix(group["unit"]), k, k, np.full(len(ids), -1.5), min_cosine) if len(ids) > 1 else [])

    return (
        dealt.join(sizes, ["table", "basket"])
        .withColumn("part", F.pmod(F.xxhash64("id", "table"), parts))
        .groupBy("table", "basket", "part")
        .applyInPandas(compare, EDGES)
    )


def shortened(edges: DataFrame, k: int, longest: int, min_cosine: float) -> DataFrame:
    """The ``k`` nearest per vector, up to ``longest`` if they are links, and every join."""
    nearest = W.partitionBy("a", "joined").orderBy(F.desc("cosine"), "b")
    listed = F.col("joined") | (F.col("rank") <= k) | (F.col("rank") <= longest) & (F.col("cosine") >= min_cosine)
    once = edges.groupBy("a", "b", "joined").agg(F.max("cosine").alias("cosine")).select("a", "b", "cosine", "joined")
    return once.withColumn("rank", F.row_number().over(nearest)).where(listed).drop("rank")


def introduced(units: DataFrame, lists: DataFrame, k: int, longest: int, min_cosine: float, tasks: int, turn: int) -> DataFrame:
    """Better edges, and joins, found by comparing the neighbours of each vector with each other.

    Where they are many, only those that a hash places close together are
    compared; each ``turn`` has an order of its own, so others meet then. The
    neighbours of a crowded vector are dealt to several tasks, and a task holds
    those of few vectors at a time.
    """
    full = F.when(F.count("*") >= k, F.least(F.min("cosine"), F.lit(min_cosine)))  # a saturated list takes every link
    worst = lists.groupBy("a").agg(full.alias("worst")).withColumnRenamed("a", "id")
    state = units.join(worst, "id", "left").select(F.col("id").alias("b"), "unit", F.coalesce("worst", F.lit(-1.5)).cast("float").alias("worst"))
    met = lists.select("a", "b").union(lists.select("b", "a")).union(units.select("id", "id")).distinct()
    crowds = met.groupBy("a").count().where(F.col("count") > CROWD).select("a", F.ceil(F.col("count") / CROWD).alias("parts"))
    part = F.pmod(F.xxhash64("b", F.lit(turn)), F.coalesce("parts", F.lit(1)))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in (*batches, None):
            rows = rest if batch is None else batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            if rows is None or not len(rows):
                continue
            hosts, guests, worst = rows["a"].to_numpy(np.int64), rows["b"].to_numpy(np.int64), rows["worst"].to_numpy(np.float32)
            x = _matrix(rows["unit"])
            cuts = [0, *(np.flatnonzero(np.diff(hosts)) + 1).tolist(), len(hosts)]
            if batch is not None:  # more neighbours of the last vector may follow
                waiting = len(hosts) - cuts[-2]
                cuts[-1] -= waiting if waiting < 2 * INTRODUCED else INTRODUCED + waiting % INTRODUCED
                rest = rows.iloc[cuts[-1] :]
            found = []
            for start, end in zip(cuts, cuts[1:]):
                for at in range(start, end, INTRODUCED):
                    some = slice(max(start, min(at, end - INTRODUCED)), min(at + INTRODUCED, end))
                    if some.stop - some.start > 1:
                        found += _compared(guests[some], x[some], k, longest, worst[some], min_cosine)
            yield _concat(found).drop_duplicates(["a", "b", "joined"])

    dealt = met.join(crowds, "a", "left").withColumn("part", part).join(state, "b").select("a", "part", "b", "unit", "worst")
    return dealt.repartition(tasks, "a", "part").sortWithinPartitions("a", "part", F.xxhash64("b", F.lit(turn))).mapInPandas(compare, EDGES)


def counted_links(units: DataFrame, placed: DataFrame, min_cosine: float) -> DataFrame:
    """(id, links): copies of other vectors in its component at or above ``min_cosine``, in double precision.

    Components are cut into blocks of bounded size, and each task compares
    one pair of blocks; small components share tasks.
    """
    sizes = placed.groupBy("component").agg(F.count("*").alias("size"))
    blocks = F.ceil(F.col("size") / COMPARED_BLOCK)
    every = F.sequence(F.lit(0), blocks - 1)
    block = F.pmod(F.xxhash64("id"), blocks)
    seats = F.concat(
        F.transform(every, lambda j: F.struct(block.alias("i"), j.alias("j"), F.lit(True).alias("asks"))),
        F.transform(every, lambda i: F.struct(i.alias("i"), block.alias("j"), F.lit(False).alias("asks"))),
    )
    rows = units.join(placed.join(sizes, "component"), "id").withColumn("deal", F.when(blocks > 1, F.col("component")).otherwise(F.pmod(F.xxhash64("component"), F.lit(4096))))
    rows = rows.select("deal", "component", "id", "unit", "copies", F.explode(seats).alias("seat")).select("deal", "component", "id", "unit", "copies", "seat.*")

    def count(group: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, part in group.groupby("component"):
            left, right = part[part["asks"]], part[~part["asks"]]
            if len(left) and len(right):
                linked = _matrix(left["unit"]) @ _matrix(right["unit"]).T >= min_cosine
                linked &= left["id"].to_numpy()[:, None] != right["id"].to_numpy()
                found.append(pd.DataFrame({"id": left["id"], "links": linked @ right["copies"].to_numpy(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame({"id": [], "links": []}, dtype="int64")

    return rows.groupBy("deal", "i", "j").applyInPandas(count, "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))


def audited_recall(units: DataFrame, placed: DataFrame, min_cosine: float, sample: int, seed: int) -> float:
    """The share of a vector's true links whose ends are in one component, averaged over the vectors of a sample that have links."""
    at = units.select("id", "unit").join(placed, "id", "left").select("id", "unit", F.coalesce("component", "id").alias("component"))
    asked = hashed_sample(at, "id", sample, seed).toPandas()
    if not len(asked):
        return 1.0
    x, ids, components = _matrix(asked["unit"]), asked["id"].to_numpy(), asked["component"].to_numpy()

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                linked = (_matrix(batch["unit"]) @ x.T >= min_cosine) & (batch["id"].to_numpy()[:, None] != ids)
                met = linked & (batch["component"].to_numpy()[:, None] == components)
                yield pd.DataFrame({"id": ids, "links": linked.sum(0), "met": met.sum(0)})[linked.any(0)]

    true = at.mapInPandas(search, "id long, links long, met long").groupBy("id").agg((F.sum("met") / F.sum("links")).alias("share"))
    share = true.agg(F.avg("share")).first()[0]
    return 1.0 if share is None else share


def all_joins(units: DataFrame, count: int, min_cosine: float) -> DataFrame:
    """The joins by all links there are: each task compares the vectors of two blocks of bounded size."""
    blocks = max(2, -(-count // COMPARED_BLOCK))
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = units.select("id", "unit", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("own"), other.alias("other"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        x = _matrix(group["unit"])
        linked = x @ x.T >= min_cosine
        np.fill_diagonal(linked, False)
        return _joins(group["id"].to_numpy(), linked)

    pairs = dealt.where("own <> other").groupBy(F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    return pairs.applyInPandas(compare, EDGES)


def linked_vectors(
    vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", min_cosine: float = 0.95,
    neighbours: int = 10, rounds: int = 2, most_rounds: int = 8, recall: float = 0.98, audited: int = 1000, seed: int = 17,
) -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` (the smallest id reachable by links) and ``kept``.

    ``kept`` marks the one vector of each component whose id is the
    component's. Vectors that are null, zero or hold null or non-finite
    components link with nothing, nor do rows without an id. Shorter vectors
    count as ending in zeros. An empty table gives an empty result.
    """
    known = checkpointed(unit_vectors(vectors, vec_id, vector))
    units = checkpointed(known.groupBy("unit").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    count = units.count()
    tasks = max(int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")), count // 10_000)
    graph, done = None, 0
    while True:
        near = first_neighbours(units.select("id", "unit"), count, neighbours, min_cosine, seed + done)
        graph = checkpointed(shortened(graph.union(near) if graph else near, neighbours, neighbours << done, min_cosine))
        for done in range(done + 1, done + 1 + rounds):
            longest = neighbours << done
            better = introduced(units.select("id", "unit"), graph.where("not joined"), neighbours, longest, min_cosine, tasks, done)
            graph = checkpointed(shortened(graph.union(better), neighbours, longest, min_cosine))
        placed = checkpointed(connected_components(graph.where("joined")))
        if audited_recall(units, placed, min_cosine, audited, seed) >= recall:
            break
        if done >= most_rounds:
            placed = checkpointed(connected_components(all_joins(units, count, min_cosine)))
            break
    links = units.select("id", "unit", "copies").join(placed, "id", "left").join(counted_links(units, placed, min_cosine), "id", "left")
    links = checkpointed(links.withColumn("component", F.coalesce("component", "id")))
    first = links.groupBy("component").agg(F.min("id").alias("component_id"))
    result = links.join(first, "component").select("unit", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    of = known.join(result, "unit").select("id", "n_links", "component_id")
    alone = F.coalesce("component_id", F.col(vec_id))
    return vectors.select(vec_id).join(of, F.col(vec_id) == F.col("id"), "left").select(
        vec_id, F.coalesce("n_links", F.lit(0)).alias("n_links"), alone.alias("component_id"), F.coalesce(F.col(vec_id) == alone, F.lit(False)).alias("kept")
    )
