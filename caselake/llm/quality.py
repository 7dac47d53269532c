"""Quality filtering with statistically certified cutoffs, using only DataFrame operations.

Cutoffs are calibrated with the Learn then Test framework (Angelopoulos et al., 2021):

1. A third of the labelled texts is used to estimate each rule's mean score and spread per stratum.
   A ``level`` then defines one cutoff per rule, ``2 ** (level / 4)`` spreads above the mean.
2. On the holdout, an exact binomial test checks for each level whether all rules combined
   reject less than ``max_false_rejection`` of the good texts.
3. The significance level is split across strata (Bonferroni correction). Within a stratum the
   levels are nested, so they form a fixed sequence of tests and need no further correction.
4. Of the levels that pass, the one with the fewest holdout errors is selected.

The false rejection bound therefore holds in all strata simultaneously at the stated confidence.
"""

import math
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    avg,
    ceil,
    col,
    exp,
    explode,
    greatest,
    inline,
    least,
    lit,
    log2,
    min_by,
    pmod,
    sequence,
    size,
    sqrt,
    stddev_pop,
    struct,
    when,
    xxhash64,
)

from caselake.functions.distributions import log_choose
from caselake.llm.documents import text_or_empty
from caselake.llm.text_measures import compute_text_metrics
from caselake.operators.joins import skew_join
from caselake.workspace import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_LEVELS_PER_DOUBLING = 4
_MAX_LEVEL = 40


class QualityRule(NamedTuple):
    """A score computed from the text metrics (higher is worse) and its minimum spread."""

    score: Callable[[], Column]
    min_spread: float


def _ratio(numerator: str, denominator: str) -> Callable[[], Column]:
    return lambda: col(numerator) / greatest(denominator, lit(1))


RULES = {
    "symbols": QualityRule(_ratio("n_symbols", "word_chars"), 0.005),
    "capitals": QualityRule(_ratio("n_capitals", "word_chars"), 0.01),
    "non_letters": QualityRule(_ratio("n_non_letters", "word_chars"), 0.01),
    "duplicate_lines": QualityRule(_ratio("n_dup_lines", "n_lines"), 0.02),
    "repeated_words": QualityRule(_ratio("n_repeat_words", "n_words"), 0.02),
    "long_words": QualityRule(_ratio("word_chars", "n_words"), 0.2),
    "short_words": QualityRule(_ratio("n_words", "word_chars"), 0.01),
}


def compute_quality_metrics(docs: DataFrame, stratum_col: str = "lang") -> DataFrame:
    """Materialize ``doc_id``, ``stratum``, ``text_hash``, the text metrics and ``base_failed``.

    A text fails the base rules if it is too short or too repetitive; a null or empty text has no
    words and therefore fails. Texts are not truncated. Each input row yields one output row,
    including duplicates and rows with a null id, so empty input returns no rows. Null is treated
    as its own stratum. Other columns are ignored.
    """
    metrics = docs.select(
        col("doc_id").cast("long"),
        struct(col(stratum_col).alias("value")).alias("stratum"),
        xxhash64(text_or_empty()).alias("text_hash"),
        inline(array(compute_text_metrics(text_or_empty()))),
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    base_failed = (col("n_words") < MIN_WORDS) | is_repetitive
    return materialize(metrics.withColumn("base_failed", base_failed), "measures")


def calibrate_cutoffs(
    metrics: DataFrame,
    labels: DataFrame,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Mapping[str, QualityRule] = RULES,
) -> DataFrame:
    """Return the ``cutoffs`` and holdout statistics for each ``stratum`` that can be certified.

    ``labels`` has ``doc_id`` and ``quality``, where 1 means good. Null labels are skipped, and
    conflicting labels resolve to good. Texts are deduplicated, since duplicates are not independent
    samples. The guarantee applies to good texts that pass the base rules. Ties between levels are
    broken in favour of the most lenient.
    """
    if not (0 < max_false_rejection < 1 and 0.5 <= confidence < 1):
        raise ValueError(
            "max_false_rejection must be in (0, 1) and confidence in [0.5, 1)"
        )
    examples = _build_labelled_examples(metrics, labels, rules)
    is_train = pmod("text_hash", lit(3)) == 0
    scales = materialize(
        _compute_score_scales(examples.filter(is_train & col("good")), rules), "scales"
    )
    alpha = (1 - confidence) / max(scales.count(), 1)

    level_stats = _evaluate_holdout(
        skew_join(examples.filter(~is_train), scales, ["stratum"]), rules
    )
    candidates = level_stats.filter(
        col("n_good_rejected") < max_false_rejection * col("n_good")
    )
    p_value = binomial_cdf(col("n_good_rejected"), col("n_good"), max_false_rejection)
    certified = candidates.withColumn("p_value", p_value).filter(
        col("p_value") <= alpha
    )

    sort_key = struct(col("n_good_rejected") + col("n_bad_kept"), -col("level"))
    evidence = struct("level", "n_good", "n_good_rejected", "n_bad_kept", "p_value")
    best_levels = certified.groupBy("stratum").agg(
        min_by(evidence, sort_key).alias("evidence")
    )
    cutoffs = _cutoffs_at_level(col("evidence.level"), rules).alias("cutoffs")
    result = skew_join(best_levels, scales, ["stratum"]).select(
        "stratum", cutoffs, "evidence.*"
    )
    return materialize(result, "cutoffs")


def apply_quality_rules(
    metrics: DataFrame, cutoffs: DataFrame, rules: Mapping[str, QualityRule] = RULES
) -> DataFrame:
    """Add ``failed_rules`` and ``kept``. A score equal to its cutoff passes.

    In a stratum without certified cutoffs, e.g. one with too few labels, only the base rules apply.
    """
    joined = skew_join(
        metrics, cutoffs.select("stratum", "cutoffs"), ["stratum"], "left"
    )
    violations = (
        when(rule.score() > col("cutoffs")[name], name) for name, rule in rules.items()
    )
    evaluated = joined.select(
        *metrics.columns, array_compact(array(*violations)).alias("failed_rules")
    )
    return evaluated.withColumn(
        "kept", ~col("base_failed") & (size("failed_rules") == 0)
    )


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Return the probability of at most ``successes`` in ``trials``.

    ``successes`` must not exceed the mean. The PMF is summed term by term, omitting terms more
    than ten standard deviations below ``successes``, which are negligible at double precision.
    """

    def pmf(count: Column) -> Column:
        log_coefficient = log_choose(trials, count)
        return exp(
            log_coefficient
            + count * math.log(probability)
            + (trials - count) * math.log1p(-probability)
        )

    lower_bound = greatest(
        successes - ceil(10 * sqrt(trials * probability)) - 20, lit(0)
    )
    return aggregate(
        sequence(lower_bound, successes), lit(0.0), lambda acc, k: acc + pmf(k)
    )


def _build_labelled_examples(
    metrics: DataFrame, labels: DataFrame, rules: Mapping[str, QualityRule]
) -> DataFrame:
    binary_labels = labels.select(
        col("doc_id").cast("long"), (col("quality") == 1).alias("good")
    )
    any_good = F.max("good").alias("good")
    doc_labels = binary_labels.dropna().groupBy("doc_id").agg(any_good)
    labelled = skew_join(metrics.filter(~col("base_failed")), doc_labels, ["doc_id"])
    scores = struct(*(rule.score().alias(name) for name, rule in rules.items())).alias(
        "scores"
    )
    return materialize(
        labelled.groupBy("stratum", "text_hash", scores).agg(any_good), "examples"
    )


def _compute_score_scales(
    good_examples: DataFrame, rules: Mapping[str, QualityRule]
) -> DataFrame:
    scores = {name: col("scores")[name] for name in rules}
    means = (avg(score).alias(name) for name, score in scores.items())
    spreads = (
        (stddev_pop(scores[name]) + rules[name].min_spread).alias(name)
        for name in rules
    )
    return good_examples.groupBy("stratum").agg(
        struct(*means).alias("usual"), struct(*spreads).alias("spread")
    )


def _cutoffs_at_level(level: Column, rules: Mapping[str, QualityRule]) -> Column:
    multiplier = F.pow(lit(2.0), level / _LEVELS_PER_DOUBLING)
    mean, spread = col("usual"), col("spread")
    return struct(
        *((mean[name] + multiplier * spread[name]).alias(name) for name in rules)
    )


def _evaluate_holdout(
    holdout: DataFrame, rules: Mapping[str, QualityRule]
) -> DataFrame:
    """Count holdout outcomes per stratum and level, pre-aggregating by lowest passing level."""
    z_scores = (
        (col("scores")[name] - col("usual")[name]) / col("spread")[name]
        for name in rules
    )
    required_level = ceil(_LEVELS_PER_DOUBLING * log2(greatest(lit(1.0), *z_scores)))
    min_passing_level = least(required_level, lit(_MAX_LEVEL + 1)).alias("passes_from")
    histogram = holdout.groupBy("stratum", "good", min_passing_level).count()
    by_level = histogram.withColumn("level", explode(sequence(lit(0), lit(_MAX_LEVEL))))
    is_good = col("good")
    is_kept = col("passes_from") <= col("level")
    conditions = {
        "n_good": is_good,
        "n_good_rejected": is_good & ~is_kept,
        "n_bad_kept": ~is_good & is_kept,
    }
    totals = (
        F.sum(col("count") * condition.cast("int")).alias(name)
        for name, condition in conditions.items()
    )
    return by_level.groupBy("stratum", "level").agg(*totals)
