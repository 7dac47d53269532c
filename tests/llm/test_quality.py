"""Tests for quality metrics against a Python reference, and the cutoffs' false rejection bound."""

import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import avg, col, floor, lit, rand, xxhash64

from caselake.llm import jobs, quality
from tests.builders import count_rows, make_df
from tests.llm.samples import generate_text, load_sample_texts, add_conflicting_columns

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
DOCS_SCHEMA = "doc_id long, text string, lang string"
LABELS_SCHEMA = "doc_id long, quality int"


def brute_force(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text := text or "")
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols, n_dup_lines = len(re.findall("[#*$%&|<>]", text)), len(lines) - len(
        set(lines)
    )
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def test_edge_case_metrics_match_reference_and_only_base_rules_apply_without_labels(
    spark,
):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("ab#<🙂\xa0  \n\t\r", k=size)) for size in range(0, 600, 3)
    ]
    texts += [
        None,
        "a a a",
        "a a a a",
        "x\n \n \nx\nx\r",
        "ab c d a bc d",
        generate_text(1, 60_000),
    ]
    rows = [(i % 5 or None, text, None) for i, text in enumerate(texts)] * 2
    metrics = quality.compute_quality_metrics(
        add_conflicting_columns(make_df(spark, DOCS_SCHEMA, rows))
    )
    labels = make_df(spark, LABELS_SCHEMA, [(1, None), (None, 1), (2, 0), (2, 1)])
    result = quality.apply_quality_rules(
        metrics, quality.calibrate_cutoffs(metrics, labels)
    )
    expected = Counter(
        (*values, not values[-1]) for values in map(brute_force, texts * 2)
    )
    assert count_rows(result, *BASE_COLUMNS, "kept") == expected


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 1), (0, 90), (1, 21), (3, 200), (40, 1000), (430, 10_000)]
    cdf = quality.binomial_cdf(col("k"), col("n"), 0.05)
    for k, n, actual in (
        make_df(spark, "k long, n long", cases).select("*", cdf).collect()
    ):
        expected = Fraction(
            sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n
        )
        assert actual == pytest.approx(float(expected), rel=1e-9)


def test_false_rejection_rate_is_bounded_per_stratum_when_classes_overlap(spark):
    # Good documents score uniformly on [0, stratum), so a cutoff's true false rejection rate is known.
    is_good = col("id") % 2
    stratum = floor(col("id") / 3000) + 1
    metrics = spark.range(0, 60_030, 1, 4).select(
        col("id").alias("doc_id"),
        stratum.alias("stratum"),
        xxhash64("id").alias("text_hash"),
        ((rand(1) + 0.6 * (1 - is_good)) * stratum).alias("noise"),
        lit(False).alias("base_failed"),
        is_good.alias("quality"),
    )
    rules = {"noise": quality.QualityRule(lambda: col("noise"), 0.001)}
    labels = metrics.filter("quality = 0 OR doc_id % 4 = 1")
    cutoffs = quality.calibrate_cutoffs(metrics, labels, 0.1, rules=rules).collect()
    assert sorted(row.stratum for row in cutoffs) == list(range(1, 21))
    for row in cutoffs:
        assert 0.9 <= row.cutoffs.noise / row.stratum < 1.1
        assert row.p_value <= 0.05 / 21


def test_empty_input_returns_no_rows(spark):
    metrics = quality.compute_quality_metrics(make_df(spark, DOCS_SCHEMA, []))
    cutoffs = quality.calibrate_cutoffs(metrics, make_df(spark, LABELS_SCHEMA, []))
    assert quality.apply_quality_rules(metrics, cutoffs).collect() == []


def test_job_keeps_high_quality_and_rejects_low_quality_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    result = jobs.quality_verdicts(spark, data_dir)
    expected = {
        (doc_id, *brute_force(text)): 1
        for doc_id, text in load_sample_texts(spark, data_dir).items()
    }
    assert count_rows(result, "doc_id", *BASE_COLUMNS) == expected
    labelled_df = result.filter("NOT base_failed").join(
        jobs.read(spark, data_dir, "labels"), "doc_id"
    )
    keep_rates = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.95 and keep_rates[0] < 0.1
