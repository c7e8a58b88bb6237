"""K-means clusters with bounds tightened by the geometry of each centroid's drift.

Every vector remembers how near any centroid but its own can be at least. When
the centroids move, that bound has to be loosened. The usual loosening is the
longest drift. A cluster's vectors lie in a sphere around the old centroid,
though, and in the plane through the sphere's centre and another centroid's
path one sees how much nearer that centroid can have come to any of them: as
much as it drifted if the sphere lies ahead of it, less from the side, and
nothing if it moved away. A vector whose own centroid is nearer than its bound
keeps its cluster after a single distance; only ambiguous vectors are compared
with all centroids.

Components are integers, so distances, sums and centroids are exact and do not
depend on how the rows are partitioned. Vectors stay packed in blocks where
they were read. A round maps the blocks and shuffles nothing but one sum per
block and cluster, so a lost executor's blocks are rebuilt from their own rows
alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.llm.lineage import checkpointed
from martlens.llm.top_scores import scaled

BLOCKS = "ids binary, vectors binary, clusters binary, nearest_other binary, sums array<struct<cluster:int,size:long,reach:long,inertia:long,total:array<long>>>"
#: Distances are rounded; a bound has to hold by more than this share to spare a vector the comparison.
MARGIN = 1e-9


@dataclass
class Clusters:
    """``vectors`` has id, cluster and squared distance; the lists hold a value for each cluster."""

    vectors: DataFrame
    centroids: list[list[int]]
    inertia: list[int]


def loosening(old: np.ndarray, new: np.ndarray, reach: np.ndarray) -> np.ndarray:
    """How much nearer any other centroid can have come to a vector within ``reach[i]`` of ``old[i]``, for each i.

    With m the middle of a centroid's path, the difference of a vector's
    distances to both ends is at most the path's length times the cosine of the
    angle at m between the path and the vector. The sphere's least such angle
    is that of its centre less half the angle that the sphere fills.
    """
    path, middle = (new - old).astype(float), (new + old) / 2
    length = np.linalg.norm(path, axis=1)
    least = np.zeros(len(old))
    for i, centre in enumerate(old):
        sight = centre - middle
        away = np.linalg.norm(sight, axis=1)
        product = np.maximum(away * length, 1e-300)
        centre_angle = np.arccos(np.clip((sight * path).sum(1) / product, -1, 1))
        angle = centre_angle - np.arcsin(np.minimum(1, reach[i] / np.maximum(away, 1e-300)))
        nearer = length * np.cos(np.clip(angle, 0, np.pi / 2))
        nearer[i] = 0
        least[i] = nearer.max()
    return least * (1 + MARGIN)


def reassigned(x: np.ndarray, clusters: np.ndarray, nearest_other: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each row's cluster, squared distance and bound on all other centroids; of equally near ones the first wins."""
    gap = x - centroids[clusters]
    distance = np.einsum("ij,ij->i", gap, gap)
    unsure = np.flatnonzero(np.sqrt(distance) * (1 + MARGIN) >= nearest_other * (1 - MARGIN))
    if len(unsure):
        each = np.empty((len(unsure), len(centroids)), np.int64)
        for j, centroid in enumerate(centroids):
            gap = x[unsure] - centroid
            each[:, j] = np.einsum("ij,ij->i", gap, gap)
        best = each.argmin(1)
        clusters, nearest_other, distance = clusters.copy(), nearest_other.copy(), distance.copy()
        clusters[unsure], distance[unsure] = best, each[np.arange(len(unsure)), best]
        each[np.arange(len(unsure)), best] = np.iinfo(np.int64).max
        nearest_other[unsure] = np.sqrt(each.min(1).astype(float))
    return clusters, distance, nearest_other


def _sums(x: np.ndarray, clusters: np.ndarray, distance: np.ndarray) -> list[dict]:
    order = np.argsort(clusters, kind="stable")
    found, starts, sizes = np.unique(clusters[order], return_index=True, return_counts=True)
    over = lambda how, values: how.reduceat(values[order], starts)
    columns = found, sizes, over(np.maximum, distance), over(np.add, distance), over(np.add, x)
    return [dict(zip(("cluster", "size", "reach", "inertia", "total"), row)) for row in zip(*(c.tolist() for c in columns))]


def clustered(
    vectors: DataFrame, clusters: int = 8, rounds: int = 10, vec_id: str = "vec_id", vector: str = "embedding",
    width: int = 64, scale: int = 1024, seed: int = 3,
) -> Clusters:
    """Assigns every vector to the nearest of ``clusters`` centroids after ``rounds`` rounds of k-means.

    Components become floor(scale * x). Vectors that are null, hold null or
    non-finite components or don't have ``width`` of them are left out, as are
    rows without an id; repeated rows count each time. The first centroids are
    the vectors whose ids come first by a seeded hash, fewer if there are
    fewer vectors. A centroid is the floor of its vectors' mean; one without
    vectors stays. Squared distances must fit 64-bit integers.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), scaled(vector, scale).alias("v")).where((F.size("v") == width) & F.col("id").isNotNull())
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    centroids = np.array([r["v"] for r in rows.orderBy(place, "id", "v").limit(clusters).collect()], np.int64).reshape(-1, width)

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = np.array(batch["v"].tolist(), np.int64)
                start = np.zeros(len(x), np.int32).tobytes(), np.full(len(x), -np.inf).tobytes()
                yield pd.DataFrame([(batch["id"].to_numpy(np.int64).tobytes(), x.tobytes(), *start, [])], columns=columns)

    def assigning(centroids: np.ndarray, loosened: np.ndarray):
        def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for ids, vectors, own, bound, _ in batch.itertuples(index=False):
                    x, own = np.frombuffer(vectors, np.int64).reshape(-1, width), np.frombuffer(own, np.int32)
                    own, distance, bound = reassigned(x, own, np.frombuffer(bound) - loosened[own], centroids)
                    yield pd.DataFrame([(ids, vectors, own.tobytes(), bound.tobytes(), _sums(x, own, distance))], columns=columns)

        return assign

    columns = ["ids", "vectors", "clusters", "nearest_other", "sums"]
    blocks, loosened = rows.mapInPandas(packed, BLOCKS), np.zeros(len(centroids))
    held = []
    for turn in range(rounds + 1 if len(centroids) else 0):
        blocks = blocks.mapInPandas(assigning(centroids, loosened), BLOCKS).persist(StorageLevel.MEMORY_AND_DISK)
        held.append(blocks)
        part = blocks.select(F.explode("sums").alias("s")).select("s.*")
        totals = part.groupBy("cluster").agg(
            F.sum("size").alias("size"), F.max("reach").alias("reach"), F.sum("inertia").alias("inertia"),
            F.array(*[F.sum(F.col("total")[i]) for i in range(width)]).alias("total"),
        ).collect()  # a row for each cluster
        if len(held) > 1:
            held.pop(0).unpersist()
        if turn < rounds:
            moved, reach = centroids.copy(), np.zeros(len(centroids))
            for t in totals:
                moved[t["cluster"]] = np.array(t["total"], np.int64) // t["size"]
                reach[t["cluster"]] = np.sqrt(t["reach"]) * (1 + MARGIN)
            centroids, loosened = moved, loosening(centroids, moved, reach)

    last = centroids

    def unpacked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, vectors, own, *_ in batch.itertuples(index=False):
                own = np.frombuffer(own, np.int32)
                gap = np.frombuffer(vectors, np.int64).reshape(-1, width) - last[own]
                yield pd.DataFrame({"id": np.frombuffer(ids, np.int64), "cluster": own, "distance": np.einsum("ij,ij->i", gap, gap)})

    found = checkpointed(blocks.mapInPandas(unpacked, "id long, cluster int, distance long"))
    for frame in held:
        frame.unpersist()
    inertia = [0] * len(centroids)
    for t in totals if len(centroids) else []:
        inertia[t["cluster"]] = t["inertia"]
    return Clusters(found, centroids.tolist(), inertia)
