"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.llm.lineage import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id in ``edges`` (columns ``a``, ``b``: long); ``component`` is one id of each component.

    Each round gives the ids a new random order and moves every id to the
    first of itself and its neighbours. Edges are then redrawn between the
    places moved to, and those inside one place vanish, so a fixed share of
    the ids disappears per round whatever the graph's shape, a long chain as
    well as a star. The minimum is taken before the shuffle, so an id with
    many neighbours costs each task one row. Afterwards the moves are
    followed from the last round back to the first. Repeated edges and edges
    from an id to itself do no harm; nulls must be left out by the caller.
    """
    rest = checkpointed(edges.select("a", "b").where("a <> b").distinct())
    moves = []
    while not rest.isEmpty():
        order = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(len(moves))).alias("h"), F.col(c).alias("id"))
        both = rest.union(rest.select("b", "a")).select("a", F.least(order("a"), order("b")).alias("first"))
        move = checkpointed(both.groupBy("a").agg(F.min("first").alias("first")).select("a", F.col("first.id").alias("to")))
        moves.append(move)
        rest = checkpointed(
            rest.join(move.select("a", F.col("to").alias("a2")), "a")
            .join(move.select(F.col("a").alias("b"), F.col("to").alias("b2")), "b")
            .where("a2 <> b2")
            .select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b"))
            .distinct()
        )
    if not moves:
        return rest.select(F.col("a").alias("id"), F.col("b").alias("component"))
    found = moves.pop()
    while moves:
        later = found.select(F.col("a").alias("to"), F.col("to").alias("last"))
        found = moves.pop().join(later, "to", "left").select("a", F.coalesce("last", "to").alias("to"))
    return found.select(F.col("a").alias("id"), F.col("to").alias("component"))
