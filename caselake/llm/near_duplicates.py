"""Group near-duplicate documents using MinHash and locality-sensitive hashing (LSH).

1. Documents with identical shingle sets collapse into one node, so copies share one signature.
2. Signatures are split into bands, and nodes that match on a band share a bucket.
3. Each bucket generates a star of candidate edges from its hub to every other member, rather than
   all pairs. The hub is the member with the most collisions across all buckets, which is usually
   the text the others were derived from.
4. Members can be similar to each other without being similar to the hub. Those not connected by
   star edges are compared in tiles of bounded size, where each member acts as the hub in turn.

Every edge is verified against the full shingle sets, and a tile emits only edges that merge
separate clusters. Cost is linear in the members that are similar to their hub or have many unique
shingles. For the rest it grows with their count times the bucket size, which is needed to avoid
dropping edges.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_repeat,
    arrow_udf,
    bit_xor,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from caselake.llm.arrays import (
    flatten_lists,
    to_list_array,
    counts_to_offsets,
    owners,
    iter_text_blocks,
    rebatch_by_key,
)
from caselake.llm.documents import (
    DOC_KEY_COLUMNS,
    attach,
    document_key,
    releasing_shuffles,
    text_bytes,
)
from caselake.llm.minhash import (
    hash_lsh_bands,
    compute_shingle_sets,
    compute_signatures,
)
from caselake.operators.graphs import connected_components
from caselake.operators.joins import skew_join
from caselake.workspace import run_concurrently, interim_tables, materialize

_BLOCK_SHINGLES = 250_000
# Bit flags for a member's kind. Two members that share a flag do not need to be compared.
_IN_LARGEST_PARTY, _LONER, _KINDS = 1, 2, 4
_SKETCH = "n_shingles long, node binary, buckets array<long>"


def group_near_duplicates(
    docs: DataFrame,
    min_percent: int = 80,
    shingle_words: int = 5,
    bands: int = 25,
    band_rows: int = 5,
    block_size: int = 512,
) -> DataFrame:
    """Assign each document to a group of near-duplicates.

    Returns one row per document with ``DOC_KEY_COLUMNS``, ``doc_id``, ``n_rows``, ``n_shingles``,
    ``component_id`` and ``kept``.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    ``min_percent``. ``component_id`` is the minimum id in the connected component, or null if no
    member has an id, and ``kept`` flags the group's first document. Null texts and texts with no
    words are never linked. Texts are never truncated. Duplicate rows count as one document, with
    the row count in ``n_rows``; see :mod:`caselake.llm.documents` for ties and null ids. Other
    columns are ignored, and empty input gives empty output.

    There are no false positives. A pair with similarity ``s`` is missed with probability about
    ``(1 - s ** band_rows) ** bands``: by default 5e-5 at 0.8 and 4e-7 at 0.85. ``block_size`` is
    the number of members along one side of a tile and does not affect the result.
    """
    if (
        not 0 < min_percent <= 100
        or min(shingle_words, bands, band_rows, block_size) < 1
    ):
        raise ValueError("min_percent must be from 1 to 100, and all sizes positive")
    spark = docs.sparkSession
    with releasing_shuffles(spark), interim_tables(spark) as store:
        sketches = store(_compute_sketches(docs, shingle_words, bands, band_rows))
        members = store(_get_bucket_members(sketches))
        # Negate the sum so that the node with the most bucket collisions sorts first.
        rank = struct((-F.sum("mates")).alias("mates"), col("node")).alias("rank")
        ranks = store(members.groupBy("node").agg(rank))
        star_edges, sets = run_concurrently(
            spark,
            lambda: store(_build_star_edges(members, ranks)),
            lambda: store(_compute_node_shingles(docs, sketches, ranks, shingle_words)),
        )
        verified_edges = store(_verify_star_edges(star_edges, sets, min_percent))
        candidates = store(
            _find_remaining_candidates(
                star_edges, verified_edges, sets, min_percent, block_size
            )
        )
        tile_assignments = _assign_tiles(candidates, block_size)
        edges = verified_edges.select("node", "hub.node").union(
            _tile_links(tile_assignments, sets, min_percent)
        )
        return materialize(
            _assign_groups(sketches, connected_components(edges)), "near-duplicates"
        )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep one row of ``docs``, with all its columns, per :func:`group_near_duplicates` group.

    Repeated rows of the same document are also deduplicated.
    """
    kept_docs = group_near_duplicates(docs, **options).filter("kept")
    unique_rows = attach(
        docs, kept_docs.filter(col("n_rows") == 1).select(DOC_KEY_COLUMNS), "left_semi"
    )
    duplicate_keys = kept_docs.filter(col("n_rows") > 1).select(DOC_KEY_COLUMNS)
    if duplicate_keys.isEmpty():
        return unique_rows
    duplicate_rows = attach(docs, duplicate_keys, "left_semi").select(
        *document_key(), struct("*").alias("row")
    )
    deduplicated = duplicate_rows.groupBy(DOC_KEY_COLUMNS).agg(
        min_by("row", to_json("row")).alias("row")
    )
    return unique_rows.union(deduplicated.select("row.*"))


def _compute_sketches(
    docs: DataFrame, shingle_words: int, bands: int, band_rows: int
) -> DataFrame:
    def sketch_block(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        shingles, bounds = compute_shingle_sets(data, offsets, shingle_words)
        sizes = np.diff(bounds)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(bounds.tolist())
        ]
        buckets = hash_lsh_bands(
            compute_signatures(shingles, bounds, bands * band_rows), bands
        )[sizes > 0]
        bucket_lists = to_list_array(
            buckets.ravel(), counts_to_offsets(bands * (sizes > 0))
        )
        fields = {"n_shingles": sizes, "node": digests, "buckets": bucket_lists}
        return pa.record_batch(fields).to_struct_array()

    def sketch_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [sketch_block(*block) for _, *block in iter_text_blocks(texts)]
        )

    sketches = docs.select(
        *document_key(),
        "doc_id",
        arrow_udf(sketch_texts, _SKETCH)(text_bytes()).alias("sketch"),
    )
    singleton_node = concat_ws(":", *DOC_KEY_COLUMNS).cast("binary")
    node = when(col("n_shingles") > 0, col("node")).otherwise(singleton_node)
    return sketches.select(*DOC_KEY_COLUMNS, "doc_id", "sketch.*").withColumn(
        "node", node
    )


def _get_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the members of multi-node buckets, with the count of other members in ``mates``."""
    nodes = sketches.select("node", "n_shingles", "buckets").distinct()
    members = nodes.select(explode("buckets").alias("bucket"), "node", "n_shingles")
    collision_counts = members.groupBy("bucket").agg((count("*") - 1).alias("mates"))
    return skew_join(members, collision_counts.filter(col("mates") > 0), ["bucket"])


def _build_star_edges(members: DataFrame, ranks: DataFrame) -> DataFrame:
    """Return each non-hub bucket member, with the rank of its bucket's hub in ``hub``."""
    hubs = (
        skew_join(members, ranks, ["node"])
        .groupBy("bucket")
        .agg(F.min("rank").alias("hub"))
    )
    edges = skew_join(members, hubs, ["bucket"])
    return edges.filter(col("node") != col("hub.node"))


def _compute_node_shingles(
    docs: DataFrame, sketches: DataFrame, wanted: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute shingles for the ``wanted`` nodes only; storing all would exceed the corpus size."""

    def shingle_texts(texts: pa.Array) -> pa.Array:
        sets = (
            compute_shingle_sets(*block, shingle_words)
            for _, *block in iter_text_blocks(texts)
        )
        return pa.concat_arrays(
            [to_list_array(values.view(np.int64), bounds) for values, bounds in sets]
        )

    docs_by_node = skew_join(sketches, wanted, ["node"], "left_semi").groupBy("node")
    first_docs = docs_by_node.agg(
        F.min(struct(*DOC_KEY_COLUMNS)).alias("first")
    ).select("node", "first.*")
    texts = skew_join(
        docs.select(*document_key(), text_bytes().alias("bytes")),
        first_docs,
        DOC_KEY_COLUMNS,
    )
    shingles = arrow_udf(shingle_texts, "array<long>")("bytes").alias("shingles")
    return texts.select("node", "bytes").distinct().select("node", shingles)


def _meets_jaccard_threshold[T: (Column, np.ndarray)](
    n_common: T, size_sum: T, min_percent: int
) -> T:
    return 100 * n_common >= min_percent * (size_sum - n_common)


def _verify_star_edges(
    star_edges: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    edges = (
        star_edges.select("node", "hub")
        .distinct()
        .withColumn("centre", col("hub.node"))
    )
    pairs = skew_join(
        skew_join(edges, sets, ["node"]), sets.toDF("centre", "theirs"), ["centre"]
    )
    n_common = F.size(array_intersect("shingles", "theirs")).cast("long")
    size_sum = F.size("shingles").cast("long") + F.size("theirs")
    return pairs.filter(
        _meets_jaccard_threshold(n_common, size_sum, min_percent)
    ).select("node", "hub")


def _find_remaining_candidates(
    star_edges: DataFrame,
    verified_edges: DataFrame,
    sets: DataFrame,
    min_percent: int,
    block_size: int,
) -> DataFrame:
    """Return the members that may have more edges, with their ``party`` and ``loner`` columns.

    ``party`` identifies a cluster of nodes that share the same top-ranked verified hub and so are
    already connected. In large buckets it is also worth counting each member's unique shingles,
    which add to every union but to no intersection. ``loner`` flags members with so many unique
    shingles that no two of them can be linked, such as pages that share only a template.
    """
    is_large_bucket = col("mates") > block_size
    large_bucket_nodes = star_edges.filter(is_large_bucket).select("node").distinct()
    shingles = skew_join(sets, large_bucket_nodes, ["node"], "left_semi").select(
        "node", explode("shingles")
    )
    shingle_counts = shingles.groupBy("col").agg(
        count("*").alias("n"), F.min("node").alias("node")
    )
    unique_counts = (
        shingle_counts.filter(col("n") == 1)
        .groupBy("node")
        .agg(count("*").alias("own"))
    )
    clusters = verified_edges.groupBy("node").agg(F.min("hub")["node"].alias("party"))
    candidates = skew_join(
        star_edges, clusters.join(unique_counts, "node", "full"), ["node"], "left"
    )

    size = col("n_shingles")
    max_overlap = size - coalesce(when(is_large_bucket, col("own")), lit(0))
    return candidates.filter(
        _meets_jaccard_threshold(max_overlap, size + max_overlap, min_percent)
    ).select(
        "bucket",
        "node",
        "n_shingles",
        coalesce("party", "node").alias("party"),
        (~_meets_jaccard_threshold(max_overlap, 2 * size, min_percent)).alias("loner"),
    )


def _assign_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Assign members to tiles so that every pair in a bucket that needs comparing shares a tile.

    Returns ``tile``, ``node`` and ``party``. Members of each kind are split into blocks, and a
    tile is a pair of blocks. Neither the largest cluster nor the set of ``loner`` members is ever
    paired with itself, as both can be very large.
    """

    def get_partner_blocks(other_kind: int) -> Column:
        n_blocks = when(
            kind.bitwiseAND(other_kind) == 0, col("blocks")[other_kind]
        ).otherwise(0)
        return transform(
            array_repeat(lit(other_kind), n_blocks), lambda x, i: i * _KINDS + x
        )

    in_largest_cluster = (col("party") == col("largest")).cast("int")
    kind = _IN_LARGEST_PARTY * in_largest_cluster + _LONER * col("loner").cast("int")
    block = pmod(F.hash("node"), col("blocks")[kind]) * _KINDS + kind
    with_block_counts = skew_join(
        members, _count_blocks(members, block_size), ["bucket"]
    )
    assignments = with_block_counts.withColumn(
        "partner", explode(concat(*map(get_partner_blocks, range(_KINDS))))
    )
    tile = xxhash64("bucket", least(block, "partner"), greatest(block, "partner"))
    return assignments.select(tile.alias("tile"), "node", "party")


def _count_blocks(members: DataFrame, block_size: int) -> DataFrame:
    """Return each multi-cluster bucket's ``largest`` cluster and count of ``blocks`` per kind."""
    min_weight = max(1, _BLOCK_SHINGLES // block_size)
    weight = least(greatest("n_shingles", lit(min_weight)), lit(_BLOCK_SHINGLES))
    by_cluster = members.groupBy("bucket", "party").agg(
        F.sum(when(col("loner"), 0).otherwise(weight)).alias("others"),
        F.sum(when(col("loner"), weight).otherwise(0)).alias("loners"),
        *(bit_xor(xxhash64(lit(half), "node")).alias(half) for half in ("low", "high")),
    )
    cluster_stats = struct(col("others") + col("loners"), "party", "others", "loners")
    by_bucket = by_cluster.groupBy("bucket").agg(
        count("*").alias("parties"),
        F.max(cluster_stats).alias("top"),
        *(F.sum(column).alias(column) for column in ("others", "loners")),
        struct(bit_xor("low"), bit_xor("high")).alias("roster"),
    )
    block_counts = [
        ceil(kind_weight / _BLOCK_SHINGLES).cast("int")
        for column in ("others", "loners")
        for kind_weight in (col(column) - col("top")[column], col("top")[column])
    ]
    plan = struct(
        "bucket",
        col("top.party").alias("largest"),
        array(*block_counts).alias("blocks"),
    )
    # Small groups often collide in many bands, so deduplicate buckets with identical members.
    multi_cluster_buckets = by_bucket.filter(col("parties") > 1)
    return (
        multi_cluster_buckets.groupBy("roster")
        .agg(F.min(plan).alias("plan"))
        .select("plan.*")
    )


def _tile_links(seats: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_spanning_edges(tile, min_percent)
            for tile in rebatch_by_key(batches, "tile")
        )

    tiles = (
        skew_join(seats, sets, ["node"])
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return tiles.mapInArrow(find_edges, "node binary, neighbour binary")


def _find_spanning_edges(tile: pa.RecordBatch, min_percent: int) -> pa.RecordBatch:
    """Return enough edges to connect all clusters in a tile that have similar members."""
    shingles, offsets = flatten_lists(tile["shingles"])
    bitmaps = _build_shingle_bitmaps(shingles, offsets)
    sizes = np.diff(offsets)
    cluster_ids = tile["party"].dictionary_encode().indices.to_numpy().copy()
    edges = []
    for hub in range(len(tile) - 1):
        candidates = hub + np.flatnonzero(cluster_ids[hub:] != cluster_ids[hub])
        n_common = np.bitwise_count(bitmaps[candidates] & bitmaps[hub]).sum(
            axis=1, dtype=np.int64
        )
        matches = candidates[
            _meets_jaccard_threshold(
                n_common, sizes[candidates] + sizes[hub], min_percent
            )
        ]
        if len(matches):
            matched_clusters, first_indices = np.unique(
                cluster_ids[matches], return_index=True
            )
            edges += [(hub, member) for member in matches[first_indices]]
            cluster_ids[np.isin(cluster_ids, matched_clusters)] = cluster_ids[hub]
    endpoints = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.record_batch(
        [tile["node"].take(indices) for indices in endpoints],
        names=["node", "neighbour"],
    )


def _build_shingle_bitmaps(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one bitmap per set, covering only the shingles that occur in at least two sets."""
    _, codes, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    is_shared = counts[codes] > 1
    word_indices, bit_indices = np.divmod(np.cumsum(counts > 1)[codes[is_shared]], 64)
    bitmaps = np.zeros((len(offsets) - 1, word_indices.max(initial=0) + 1), np.uint64)
    flat_indices = owners(offsets)[is_shared] * bitmaps.shape[1] + word_indices
    np.add.at(
        bitmaps.ravel(), flat_indices, np.uint64(1) << bit_indices.view(np.uint64)
    )
    return bitmaps


def _assign_groups(sketches: DataFrame, components: DataFrame) -> DataFrame:
    documents = sketches.groupBy(
        *DOC_KEY_COLUMNS, "doc_id", "n_shingles", "node"
    ).count()
    with_component = skew_join(documents, components, ["node"], "left")
    with_component = with_component.withColumn(
        "component", coalesce("component", "node")
    )
    first_docs = with_component.groupBy("component").agg(
        F.min(struct(*DOC_KEY_COLUMNS)).alias("first"),
        F.min("doc_id").alias("component_id"),
    )
    return skew_join(with_component, first_docs, ["component"]).select(
        *DOC_KEY_COLUMNS,
        "doc_id",
        col("count").alias("n_rows"),
        "n_shingles",
        "component_id",
        (struct(*DOC_KEY_COLUMNS) == col("first")).alias("kept"),
    )
