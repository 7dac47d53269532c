"""Exact frequent itemset mining up to a maximum size with Apriori (Agrawal and Srikant, 1994).

MLlib's FP-growth has no size limit, so a few copies of one long basket make it enumerate all of
that basket's subsets.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    struct,
)

from caselake.operators.joins import skew_join
from caselake.workspace import materialize, spread

_FIRST_ITEMS_PER_STRIP = 128


def build_weighted_baskets(
    df: DataFrame, items: str, measures: Sequence[str] = ()
) -> DataFrame:
    """Aggregate rows with the same non-empty set of ``items`` and materialize the result.

    Returns the sorted ``items``, the row count as ``support`` and the sums of ``measures``.
    """
    grouped = df.filter(F.size(items) > 0).groupBy(sort_array(items).alias("items"))
    sums = [F.sum(name).alias(name) for name in measures]
    return materialize(grouped.agg(count("*").alias("support"), *sums), "baskets")


def find_frequent_itemsets(
    baskets: DataFrame, min_support: int, max_size: int
) -> list[DataFrame]:
    """Return the itemsets that meet ``min_support``, as one DataFrame per size starting from 1.

    ``baskets`` comes from :func:`build_weighted_baskets`. Each result has the items in ascending
    order as ``item_1``, ``item_2`` and so on, plus the summed support and measures. Only a basket's
    frequent subsets are extended, one item at a time, and the candidates are aggregated map-side.
    Long baskets are therefore counted in full without enumerating all their subsets.
    """
    measures = [name for name in baskets.columns if name != "items"]

    def count_frequent(candidates: DataFrame, item_cols: list[str]) -> DataFrame:
        counts = candidates.groupBy(item_cols).agg(
            *(F.sum(name).alias(name) for name in measures)
        )
        return materialize(counts.filter(col("support") >= min_support), "itemsets")

    item_cols = ["item_1"]
    levels = [count_frequent(baskets.withColumn("item_1", explode("items")), item_cols)]
    shards = spread(
        _sort_items_by_frequency(_replicate_long_baskets(baskets), levels[0])
    )
    extended = _extend_itemsets(shards, "item_1").filter(
        col("at") % col("strips") == col("strip")
    )
    for size in range(2, max_size + 1):
        suffix = F.slice("items", col("at") + 2, F.size("items")).alias("items")
        extended = _extend_itemsets(
            extended.select(*item_cols, *measures, suffix), f"item_{size}"
        )
        item_cols = [*item_cols, f"item_{size}"]
        level = count_frequent(extended, item_cols)
        extended = skew_join(extended, level.select(item_cols), item_cols, "left_semi")
        sorted_set = sort_array(array(*item_cols))
        levels.append(
            level.withColumns({name: sorted_set[i] for i, name in enumerate(item_cols)})
        )
    return levels


def _extend_itemsets(candidates: DataFrame, item_col: str) -> DataFrame:
    return candidates.select("*", posexplode("items").alias("at", item_col))


def _replicate_long_baskets(baskets: DataFrame) -> DataFrame:
    """Replicate long baskets so that different tasks can expand different starting items."""
    sized = baskets.withColumn("strips", ceil(F.size("items") / _FIRST_ITEMS_PER_STRIP))
    return sized.withColumn("strip", explode(sequence(lit(0), col("strips") - 1)))


def _sort_items_by_frequency(
    baskets: DataFrame, frequent_items: DataFrame
) -> DataFrame:
    """Prune infrequent items from each basket and sort the rest by ascending support.

    A frequent itemset nearly always ends in a common item, which leaves few candidate extensions.
    """
    # The baskets are read from files, so the generated IDs are stable across task retries.
    with_ids = baskets.withColumn("basket", monotonically_increasing_id())
    exploded = with_ids.withColumn("item", explode("items")).drop("items")
    supports = frequent_items.select("item_1", "support").toDF("item", "item_support")
    items = sort_array(collect_list(struct("item_support", "item")))["item"].alias(
        "items"
    )
    with_support = skew_join(exploded, supports, ["item"])
    pruned = with_support.groupBy(with_ids.drop("items").columns).agg(items)
    return materialize(pruned.filter(F.size("items") > 1).drop("basket"), "baskets")
