"""Graph algorithms whose iteration count is logarithmic in the length of the longest path."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_union,
    coalesce,
    col,
    element_at,
    explode,
    greatest,
    least,
    lit,
    size,
    struct,
    xxhash64,
)

from caselake.operators.joins import skew_join
from caselake.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each non-isolated node of a two-column edge list.

    A component is identified by one of its nodes. Uses randomised contraction (Bögeholz, Brand and
    Todor, 2020): each iteration merges every node into the node with the lowest hash among itself
    and its neighbours. The graph shrinks geometrically, and fully contracted components drop out.
    Adjacency lists are never collected, so a high-degree node costs no more than its edges.
    """
    remaining = _canonicalize_edges(edges.toDF("node", "neighbour"))
    contractions = []
    for iteration in count():
        # Use each seed twice: a hub takes its lowest neighbour's hash, then absorbs the others.
        contractions.append(_choose_leaders(remaining, seed=iteration // 2))
        for endpoint in ("node", "neighbour"):
            leaders = contractions[-1].toDF(endpoint, "leader")
            remaining = skew_join(remaining, leaders, [endpoint]).drop(endpoint)
            remaining = remaining.withColumnRenamed("leader", endpoint)
        remaining = _canonicalize_edges(remaining)
        if remaining.isEmpty():
            break

    components = contractions.pop().toDF("node", "component")
    for leaders in reversed(contractions):
        joined = skew_join(
            leaders, components.toDF("leader", "component"), ["leader"], "left"
        )
        components = joined.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return components


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, order each edge's endpoints and deduplicate."""
    non_loops = edges.filter(col("node") != col("neighbour"))
    endpoints = least("node", "neighbour"), greatest("node", "neighbour")
    return materialize(
        non_loops.select(*endpoints).toDF("node", "neighbour").distinct(), "edges"
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    priorities = [
        struct(
            xxhash64(lit(seed), endpoint).alias("ticket"), col(endpoint).alias("holder")
        )
        for endpoint in ("node", "neighbour")
    ]
    candidates = edges.select(
        explode(array("node", "neighbour")).alias("node"),
        least(*priorities).alias("offer"),
    )
    leaders = candidates.groupBy("node").agg(F.min("offer")["holder"].alias("leader"))
    # One step of pointer jumping shortens paths by two thirds instead of a half.
    two_hop = skew_join(leaders, leaders.toDF("leader", "next"), ["leader"])
    return materialize(two_hop.select("node", col("next").alias("leader")), "leaders")


def ancestor_closure(parents: DataFrame) -> DataFrame:
    """Return the reflexive transitive closure of ``parents`` as ``node`` and ``ancestor`` pairs.

    The input has one row per node, with its parent. An ancestor chain ends at a null or unknown
    parent, or at a cycle. Each iteration extends a node's chain with that of its farthest known
    ancestor, doubling the length covered (pointer jumping).
    """
    edges = parents.toDF("node", "parent")
    initial_chain = array_distinct(array_compact(array("node", "parent")))
    chains = edges.select("node", initial_chain.alias("chain"))
    while True:
        frontier = chains.withColumn("farthest", element_at("chain", -1))
        joined = skew_join(
            frontier, chains.toDF("farthest", "beyond"), ["farthest"], "left"
        )
        extended = coalesce(array_union("chain", "beyond"), "chain")
        changed = size(extended) > size("chain")
        updated = materialize(
            joined.select("node", extended.alias("chain"), changed.alias("grew"))
        )
        chains = updated.drop("grew")
        if updated.filter("grew").isEmpty():
            break
    pairs = chains.select("node", explode("chain").alias("ancestor"))
    known_nodes = edges.select(col("node").alias("ancestor"))
    return skew_join(pairs, known_nodes, ["ancestor"], "left_semi").select(
        "node", "ancestor"
    )
