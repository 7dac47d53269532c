"""Nearest-neighbour search by cosine similarity, using one vantage-point tree per shard.

A small routing tree partitions the vector space into regions. Each region is hash-partitioned by
id into a number of shards proportional to its size, so identical vectors do not cause skew. A
search has three steps:

1. Deduplicate queries by vector.
2. Search one shard in each query's own region to get an upper bound on the neighbour distance.
3. Search only the regions that the triangle inequality cannot prune at that distance.

Queries traverse a tree in blocks, and each shard emits only a few rows per query. The same
relaxation factor controls pruning in the routing tree and in the shards, so it affects both
shuffle volume and compute cost.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, PandasCogroupedOps, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array,
    array_union,
    arrow_udf,
    col,
    collect_list,
    desc,
    explode,
    inline,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from caselake.functions.expressions import digest
from caselake.llm.documents import releasing_shuffles
from caselake.llm.vantage_trees import ROOT, RoutingTree, grow_tree, search_tree
from caselake.operators.joins import skew_join
from caselake.workspace import materialize

_SHARD = ["dimension", "region", "shard"]
_FOUND = "found array<struct<vec_id: long, score: double>>"
_SAMPLE_COMPONENTS = 2**22
_SAMPLED_PER_REGION = 16
_QUERIES_ROUTED_AT_ONCE = 256


@dataclass(frozen=True)
class VPTreeIndex:
    """Vectors in tree order (``rows``), the routing tree (``crown``) and shard counts per node."""

    rows: DataFrame
    crown: RoutingTree
    shards: np.ndarray


def build_index(
    vectors: DataFrame, shard_size: int = 16_384, sample_size: int = 65_536
) -> VPTreeIndex:
    """Build an index over all valid ``vec_id`` and ``embedding`` rows, ignoring other columns.

    Rows with a null id are dropped, as are vectors that are null, empty or zero or that contain a
    null or non-finite component. Duplicate ids are resolved by keeping the vector that sorts first.

    Only the routing tree is fitted on a sample, which is capped at ``sample_size`` vectors of the
    most common dimension and at 32 MB. The routing tree is shipped with every task and is at most
    a sixteenth of that size.
    """
    if shard_size < 1 or sample_size < 1:
        raise ValueError("shard_size and sample_size must be positive")
    with releasing_shuffles(vectors.sparkSession):
        routing_tree, shard_counts = _plan_regions(
            _filter_valid_vectors(vectors), shard_size, sample_size
        )
        sharded = _assign_regions(vectors, routing_tree).withColumn(
            "shard", _assign_partition("vec_id", shard_counts)
        )
        schema = _extend_schema(sharded, "slot long, vantage long, radius double")
        trees = sharded.groupBy(_SHARD).applyInArrow(grow_tree, schema)
        return VPTreeIndex(
            materialize(trees, "vantage-trees"), routing_tree, shard_counts
        )


def nearest_neighbours(
    index: VPTreeIndex,
    queries: DataFrame,
    k: int = 5,
    relaxation: float = 1.5,
    block_size: int = 8192,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Returns ``query_id``, ``rank``, ``vec_id`` and the cosine similarity ``score``.

    A branch is pruned when its triangle-inequality lower bound, multiplied by ``relaxation``,
    exceeds the distance to the farthest neighbour kept so far. A value of 1 gives exact search,
    and each result is at most ``relaxation`` times as far as the true neighbour of the same rank.

    Queries are filtered and deduplicated as in :func:`build_index`. Candidates are the vectors with
    the same dimension and a different id; if there are fewer than ``k``, all are returned. Ties are
    broken by the smaller id. An empty index or query table gives empty output.
    """
    if min(k, relaxation, block_size) < 1:
        raise ValueError("k, relaxation and block_size must be at least 1")
    query_key = digest(to_json("vector"))
    # Fetch k + 1 because identical queries share results, which may include a query's own row.
    search_args = k + 1, relaxation, block_size
    with releasing_shuffles(queries.sparkSession):
        routed_queries = materialize(
            _assign_regions(queries, index.crown).withColumn("query", query_key),
            "queries",
        )
        primary_results = materialize(
            _search_primary_shard(index, routed_queries, *search_args),
            "first-neighbours",
        )
    candidates = primary_results.select("query", "found").union(
        _search_remaining_shards(index, primary_results, *search_args)
    )

    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    )
    ranked = candidates.select("query", inline("found")).withColumn("place", rank)
    sorted_neighbours = sort_array(
        collect_list(struct("place", "vec_id", "score"))
    ).alias("found")
    top_neighbours = (
        ranked.where(col("place") <= k + 1).groupBy("query").agg(sorted_neighbours)
    )

    query_ids = routed_queries.select("query", col("vec_id").alias("query_id"))
    without_self = F.slice(
        F.filter("found", lambda x: x["vec_id"] != col("query_id")), 1, k
    )
    result = skew_join(query_ids, top_neighbours, ["query"]).select(
        "query_id", posexplode(without_self)
    )
    return result.select(
        "query_id", (col("pos") + 1).alias("rank"), "col.vec_id", "col.score"
    )


def recall(found: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` query-neighbour pairs in ``found``; 1 if there are none."""
    n_missed = exact.join(found, ["query_id", "vec_id"], "left_anti").count()
    return 1 - n_missed / max(exact.count(), 1)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with an id and a finite, non-zero vector, and add their ``dimension``.

    Floats are widened to doubles only inside tasks, which halves the index and shuffle sizes.
    """
    is_float32 = dict(vectors.dtypes).get("embedding") == "array<float>"
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    rows = vectors.select(col("vec_id").cast("long"), vector.alias("vector"))
    doubles = col("vector").cast("array<double>")
    squared_norm = aggregate(doubles, lit(0.0), lambda acc, x: acc + x * x)
    valid_rows = rows.where(
        col("vec_id").isNotNull() & squared_norm.between(5e-324, np.finfo(float).max)
    )
    return valid_rows.withColumn("dimension", size("vector"))


def _assign_regions(vectors: DataFrame, routing_tree: RoutingTree) -> DataFrame:
    """Return one valid vector per id, with its ``dimension`` and ``region``."""

    def find_regions(column: pa.Array) -> pa.Array:
        return routing_tree.homes(column)

    with_region = _filter_valid_vectors(vectors).withColumn(
        "region", arrow_udf(find_regions, "int")("vector")
    )
    min_vector = F.min(struct("vector", "dimension", "region")).alias("least")
    return with_region.groupBy("vec_id").agg(min_vector).select("vec_id", "least.*")


def _plan_regions(
    vectors: DataFrame, shard_size: int, sample_size: int
) -> tuple[RoutingTree, np.ndarray]:
    """Fit a routing tree and return it with the number of shards each region needs.

    The tree has about one region per shard if the sample is large enough.
    """
    dimension_counts = vectors.groupBy("dimension").count()
    n_rows, most_common = dimension_counts.agg(
        F.sum("count"), F.max(array("count", "dimension"))
    ).first()
    n_vectors, dimension = most_common or (1, 1)
    sample_limit = min(sample_size, _SAMPLE_COMPONENTS // dimension)
    sample_key = pmod(xxhash64(lit("sample"), "vec_id"), lit(n_vectors))
    sampled_rows = vectors.where(
        (col("dimension") == dimension) & (sample_key < sample_limit)
    )
    sample = (
        sampled_rows.orderBy(sample_key, "vector")
        .limit(sample_limit)
        .toArrow()["vector"]
        .combine_chunks()
    )

    target_depth = ((n_vectors - 1) // shard_size).bit_length()
    max_depth = (len(sample) // (2 * _SAMPLED_PER_REGION)).bit_length()
    routing_tree = RoutingTree.fit(sample, min(target_depth, max_depth))
    sample_counts = np.bincount(
        routing_tree.homes(sample), minlength=2 * len(routing_tree.radii)
    )
    estimated_counts = sample_counts * n_vectors // max(len(sample), 1)
    estimated_counts[ROOT] += (n_rows or 0) - estimated_counts.sum()
    return routing_tree, np.maximum(-(-estimated_counts // shard_size), 1)


def _search_primary_shard(
    index: VPTreeIndex, queries: DataFrame, k: int, relaxation: float, block_size: int
) -> DataFrame:
    """Search one shard of each distinct query's region, and list the ``regions`` left to search."""
    block_counts = -(
        -_estimate_query_load(index, queries) // (index.shards * block_size)
    )
    probes = queries.drop("vec_id").dropDuplicates(["query"])
    probes = probes.withColumn("shard", _assign_partition("query", index.shards))
    routing_tree = index.crown

    def search_block(tree: pa.Table, block: pa.Table) -> pa.Table:
        found, min_scores = search_tree(tree, block, k, relaxation).columns
        rows = (
            block.drop("floor")
            .append_column("found", found)
            .append_column("floor", min_scores)
        )
        batches = rows.to_batches(_QUERIES_ROUTED_AT_ONCE)
        regions = [
            routing_tree.within_reach(batch["vector"], batch["floor"], relaxation)
            for batch in batches
        ]
        return rows.append_column(
            "regions", pa.chunked_array(regions, pa.list_(pa.int32()))
        )

    schema = _extend_schema(
        probes, f"block long, {_FOUND}, floor double, regions array<int>"
    )
    cogrouped = _cells(index, probes.withColumn("floor", lit(-np.inf)), block_counts)
    return cogrouped.applyInArrow(search_block, schema)


def _search_remaining_shards(
    index: VPTreeIndex,
    primary_results: DataFrame,
    k: int,
    relaxation: float,
    block_size: int,
) -> DataFrame:
    """Search the other shards of each query's own region and all shards of unpruned regions."""

    def search_block(tree: pa.Table, block: pa.Table) -> pa.Table:
        found = search_tree(tree, block, k, relaxation)["found"]
        return pa.table({"query": block["query"], "found": found})

    region = explode(array_union("regions", array("region"))).alias("region")
    shard_key = struct("region", "shard")
    query_regions = primary_results.select(
        "query", "vector", "dimension", "floor", shard_key.alias("home"), region
    )
    probes = query_regions.withColumn("shard", _all_partitions(index.shards)).where(
        shard_key != col("home")
    )
    cogrouped = _cells(
        index,
        probes.drop("home"),
        -(-_estimate_query_load(index, query_regions) // block_size),
    )
    return cogrouped.applyInArrow(search_block, f"query binary, {_FOUND}")


def _estimate_query_load(index: VPTreeIndex, visits: DataFrame) -> np.ndarray:
    """Estimate the distinct query count per routing tree node; 0 only if the node has none."""
    query_counts = np.zeros_like(index.shards)
    for region, count in (
        visits.groupBy("region").agg(approx_count_distinct("query")).collect()
    ):
        query_counts[region] = max(count, 1)
    return query_counts


def _cells(
    index: VPTreeIndex, visits: DataFrame, blocks: np.ndarray
) -> PandasCogroupedOps:
    """Hash-partition each shard's queries into ``blocks`` and cogroup each block with its tree."""
    trees = index.rows.withColumn("block", _all_partitions(blocks))
    query_blocks = visits.withColumn(
        "block", _assign_partition(F.hash("query"), blocks)
    )
    return trees.groupBy(*_SHARD, "block").cogroup(
        query_blocks.groupBy(*_SHARD, "block")
    )


def _assign_partition(key: Column | str, partition_counts: np.ndarray) -> Column:
    """Hash ``key`` to one of the partitions of the row's region."""
    return pmod(xxhash64(key), lit(partition_counts)[col("region")])


def _all_partitions(partition_counts: np.ndarray) -> Column:
    """Explode each row into one row per partition of its region, dropping it if there are none."""
    count = lit(partition_counts)[col("region")]
    return explode(when(count > 0, sequence(lit(0).cast("long"), count - 1)))


def _extend_schema(rows: DataFrame, columns_ddl: str) -> StructType:
    return StructType([*rows.schema, *StructType.fromDDL(columns_ddl)])
