"""Tests comparing distributed operators with brute-force results on small, skewed random inputs."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, product

import pytest
from pyspark.sql.functions import col, collect_list, lit
from caselake.operators.cooccurrence import Cooccurrence
from caselake.operators.graphs import ancestor_closure, connected_components
from caselake.operators.heavy_hitters import find_heavy_hitter_pairs
from caselake.operators.itemsets import find_frequent_itemsets, build_weighted_baskets
from caselake.operators.joins import salted_join, skew_join
from caselake.operators.numbering import (
    SLICE,
    with_preceding_max,
    with_following_min,
    number_rows,
    range_partition,
)
from caselake.operators.quantiles import histogram, quantile
from caselake.operators.ranking import ascending, top_k_per_group
from tests.builders import count_rows, make_df


@pytest.fixture
def rng():
    return random.Random(11)


def test_row_numbers_are_consecutive_and_follow_sort_order(scattered_spark, rng):
    values = [
        rng.choice([None, "hot", "hot", str(rng.randrange(99))]) for _ in range(600)
    ]
    df = make_df(scattered_spark, "value string", [(value,) for value in values])
    numbered_df = number_rows(df, ascending("value"), "n", first=10)
    expected = sorted(values, key=lambda value: (value is None, value))
    assert sorted(map(tuple, numbered_df.collect())) == list(
        enumerate(expected, start=10)
    )


def test_range_partition_spreads_duplicate_rows_across_partitions(scattered_spark):
    duplicates_df = scattered_spark.range(0, 14_000, numPartitions=14).select(
        lit("same").alias("value")
    )
    assert (
        max(count_rows(range_partition(duplicates_df, ["value"]), SLICE).values())
        <= 4000
    )


def test_running_min_and_max_span_partition_boundaries(scattered_spark, rng):
    rows = [(rng.choice("aaaabcdef"), step, rng.randrange(1000)) for step in range(300)]
    df = make_df(scattered_spark, "k string, step int, v int", rows)
    partitioned_df = range_partition(df, ["k", "step"])
    result_df = with_following_min(
        with_preceding_max(partitioned_df, "k", col("v"), "hi"), "k", col("v"), "lo"
    )
    assert set(count_rows(result_df, "step", "hi", "lo")) == {
        (
            step,
            max((v for k, _, v in rows[:step] if k == key), default=None),
            min((v for k, _, v in rows[step + 1 :] if k == key), default=None),
        )
        for key, step, _ in rows
    }


def test_top_k_per_group(scattered_spark, rng):
    rows = [
        (rng.choice(["hot", "hot", None]), n) for n in rng.sample(range(999), 200)
    ] + [("x", 5)]
    df = make_df(scattered_spark, "g string, n int", rows)
    assert set(count_rows(top_k_per_group(df, ["g"], ["n"], 3, "rank"))) == {
        (group, n, rank)
        for group in ("hot", None, "x")
        for rank, n in enumerate(sorted(n for g, n in rows if g == group)[:3], start=1)
    }


def test_quantiles_match_exact_nearest_rank(spark, rng):
    groups = {
        size: sorted(rng.randrange(-5, 30) for _ in range(size))
        for size in (1, 2, 10, 41)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    histogram_df = histogram(make_df(spark, "g int, v int", rows), ["g"], "v")
    assert set(
        count_rows(histogram_df.groupBy("g").agg(quantile("v", 50), quantile("v", 90)))
    ) == {
        (n, values[(n + 1) // 2 - 1], values[(9 * n + 9) // 10 - 1])
        for n, values in groups.items()
    }


def test_skew_join_rejects_key_types_that_hash_differently(spark):
    with pytest.raises(TypeError):
        skew_join(make_df(spark, "k int", []), make_df(spark, "k long", []), ["k"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(scattered_spark, rng, how):
    facts = [(rng.choice([1, 1, None, rng.randrange(60)]), n % 7) for n in range(500)]
    lookup = [(rng.choice([1, None, *range(30, 90)]), n) for n in range(80)] + [
        (1, 0)
    ] * 2
    facts = make_df(scattered_spark, "k int, a int", facts)
    lookup = make_df(scattered_spark, "k int, b int", lookup)
    assert count_rows(salted_join(facts, lookup, ["k"], how)) == count_rows(
        facts.join(lookup, "k", how)
    )


def test_cooccurrence_marginal_counts(spark):
    rows = [(["a", "b"], ["x"]), (["a"], ["x", "y"]), ([], ["y"]), (None, None)]
    cooccurrence = Cooccurrence(
        make_df(spark, "l array<string>, r array<string>", rows), one="l", two="r"
    )
    counts_df = cooccurrence.attach(
        cooccurrence.counts("n", "one", "two"), ones=["one"], twos=["two"], rows=[]
    )
    assert set(count_rows(counts_df, "one", "two", "n", "ones", "twos", "rows")) == {
        ("a", "x", 2, 2, 2, 4),
        ("a", "y", 1, 2, 2, 4),
        ("b", "x", 1, 1, 2, 4),
    }


def test_connected_components_on_long_chain_hub_and_random_edges(spark, rng):
    chain = rng.sample(range(1000, 1300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, 2000 + n) for n in range(200)),
        (7, 7),
        (8, None),
    ]
    edges += [(rng.randrange(150), rng.randrange(150)) for _ in range(90)]
    expected = []
    for edge in (set(edge) for edge in edges if len(set(edge) - {None}) == 2):
        overlapping = [component for component in expected if component & edge]
        expected = [component for component in expected if not component & edge] + [
            edge.union(*overlapping)
        ]

    result_df = connected_components(make_df(spark, "a int, b int", edges * 2))
    components = result_df.groupBy("component").agg(collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in components) == sorted(
        map(sorted, expected)
    )


def test_ancestor_closure_stops_at_cycles_and_missing_parents(spark, rng):
    parents = {
        node: rng.choice([node + 1] * 8 + [rng.randrange(70), None])
        for node in range(60)
    }
    expected = set()
    for node in parents:
        ancestor = node
        while ancestor in parents and (node, ancestor) not in expected:
            expected.add((node, ancestor))
            ancestor = parents[ancestor]
    assert count_rows(
        ancestor_closure(make_df(spark, "n int, p int", parents.items()))
    ) == Counter(expected)


@pytest.mark.parametrize("strip", [4, 128])
def test_frequent_itemsets_do_not_truncate_long_baskets(spark, rng, strip, monkeypatch):
    monkeypatch.setattr("caselake.operators.itemsets._FIRST_ITEMS_PER_STRIP", strip)
    baskets = [rng.sample(range(9), rng.randrange(6)) for _ in range(150)]
    baskets += [list(range(5, 25))] * 5 + [[0, 1, *range(100, 130)]]
    baskets_df = make_df(spark, "basket array<int>", [(basket,) for basket in baskets])
    itemset_dfs = find_frequent_itemsets(
        build_weighted_baskets(baskets_df, "basket"), min_support=5, max_size=4
    )
    for size, itemset_df in enumerate(itemset_dfs, start=1):
        counts = Counter(
            itemset
            for basket in baskets
            for itemset in combinations(sorted(basket), size)
        )
        assert set(count_rows(itemset_df)) == {
            (*items, n) for items, n in counts.items() if n >= 5
        }


def test_heavy_hitter_pairs_are_exact(spark, rng):
    def make_skewed_list():
        return [str(int(rng.paretovariate(1))) for _ in range(rng.randrange(5))]

    rows = [(make_skewed_list(), make_skewed_list()) for _ in range(300)]
    counts = Counter(pair for left, right in rows for pair in product(left, right))
    df = make_df(spark, "l array<string>, r array<string>", [*rows, (None, ["1"])])
    assert set(count_rows(find_heavy_hitter_pairs(df, "l", "r", Fraction(1, 100)))) == {
        (*pair, n) for pair, n in counts.items() if 100 * n >= counts.total()
    }
