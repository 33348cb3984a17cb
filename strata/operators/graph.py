"""Connected components by randomised contraction.

Every round each node moves to the neighbour (or itself) that has the least
hash under that round's seed, edges follow, and edges within a node vanish.
The expected number of nodes shrinks by a constant factor whatever the shape
of the graph, long chains included, so the rounds grow with the logarithm of
its size and their total work with the number of links. The loop ends when no
edge is left; there is no cap on rounds.

Each round is written to the shared folder, which keeps plans short and
survives the loss of executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata import session


def _stored(df: DataFrame) -> DataFrame:
    path = session.new_run_root(df.sparkSession, "components")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def link_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``; the
    component is its least node. Links with a null end are ignored."""
    one_way = links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u IS NOT NULL AND v IS NOT NULL")
    both = one_way.unionByName(one_way.select(F.col("v").alias("u"), F.col("u").alias("v")))
    edges = _stored(both.distinct())
    moves: list[DataFrame] = []
    while not edges.isEmpty():
        seed = F.lit(len(moves))
        least = F.min(F.struct(F.xxhash64("v", seed).alias("h"), F.col("v").alias("to"))).alias("best")
        chosen = edges.groupBy("u").agg(least)
        own = F.struct(F.xxhash64("u", seed).alias("h"), F.col("u").alias("to"))
        step = _stored(chosen.select("u", F.least("best", own)["to"].alias("to")))
        moves.append(step)
        ends = step.select(F.col("u").alias("v"), F.col("to").alias("v_to"))
        edges = _stored(edges.join(step, "u").join(ends, "v").where("to <> v_to")
                        .select(F.col("to").alias("u"), F.col("v_to").alias("v")).distinct())
    if not moves:
        return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    found = moves.pop()
    while moves:
        later = found.select(F.col("u").alias("to"), F.col("to").alias("end"))
        found = _stored(moves.pop().join(later, "to", "left").select("u", F.coalesce("end", "to").alias("to")))
    names = found.groupBy("to").agg(F.min("u").alias("component"))
    return found.join(names, "to").select(F.col("u").alias("node"), "component")


def components(links: DataFrame, entity: str = "entity", token: str = "token") -> DataFrame:
    """``(entity, component)`` for every entity in ``links``; component is
    the least entity id reachable through shared tokens.

    Each entity is linked with the least entity of each of its tokens, so a
    token that very many entities share adds one link per entity. A null token
    links nothing.
    """
    pairs = links.select(F.col(entity).alias("e"), F.col(token).alias("t"))
    least = pairs.groupBy("t").agg(F.min("e").alias("first"))
    linked = pairs.join(least, "t", "left").select("e", F.coalesce("first", "e").alias("first"))
    found = link_components(linked, "e", "first")
    return found.select(F.col("node").alias(entity), "component")
