"""Exact tail probabilities as column expressions."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    exp,
    factorial,
    greatest,
    least,
    lit,
    log,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from caselake.functions.expressions import let_bind


def log_choose(n: Column, k: Column) -> Column:
    """Compute the natural logarithm of the binomial coefficient, for arbitrarily large counts."""
    log_factorials = transform(array(n, k, n - k).cast("array<double>"), _log_factorial)
    return let_bind(log_factorials, lambda logs: logs[0] - logs[1] - logs[2])


def fisher_p_value(
    hits_a: Column, total_a: Column, hits_b: Column, total_b: Column
) -> Column:
    """Compute the two-sided p-value of Fisher's exact test as twice the smaller tail, capped at 1.

    The lower tail of the group with the lower rate is summed relative to its last term, the
    probability of the observed table. Terms more than twenty standard deviations below the
    observed count are skipped because they are negligible at double precision.
    """

    def group_stats(hits: Column, total: Column) -> Column:
        return struct(
            (hits / total).alias("rate"), hits.alias("hits"), total.alias("total")
        )

    def two_sided_p_value(groups: Column) -> Column:
        low = groups[0]
        high = groups[1]
        hits = groups[0]["hits"] + groups[1]["hits"]

        def add_term(acc: Column, count: Column) -> Column:
            low_ratio = count / (low["total"] - count + 1)
            return 1 + acc * low_ratio * (high["total"] - hits + count) / (
                hits - count + 1
            )

        start = greatest(
            low["hits"] - ceil(10 * sqrt(hits)), hits - high["total"], lit(0)
        )
        tail_ratio = aggregate(sequence(start, low["hits"]), lit(0.0), add_term)
        log_numerator = sum(
            log_choose(group["total"], group["hits"]) for group in (low, high)
        )
        p_observed = exp(log_numerator - log_choose(low["total"] + high["total"], hits))
        return let_bind(
            tail_ratio, lambda x: 2 * least(p_observed * x, 1 - p_observed * (x - 1))
        )

    groups_by_rate = sort_array(
        array(group_stats(hits_a, total_a), group_stats(hits_b, total_b))
    )
    return least(let_bind(groups_by_rate, two_sided_p_value), lit(1.0))


def _log_factorial(n: Column) -> Column:
    correction = 1 / (12 * n) - 1 / (360 * n**3) + 1 / (1260 * n**5)
    stirling = n * log(n) - n + log(math.tau * n) / 2 + correction
    return when(n <= 20, log(factorial(n.cast("int")))).otherwise(stirling)
