"""Tests for PII detection: base rules against reference regexes, the classifier on held-out text.

All addresses, numbers, keys and passwords in this module are synthetic.
"""

import hashlib
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caselake.llm import jobs
from caselake.llm.boosting import fit_calibration, fit_trees, sigmoid
from caselake.llm.pii import redact, train_span_model
from caselake.llm.pii_examples import (
    sample_labelled_examples,
    generate_synthetic_examples,
)
from caselake.llm.pii_spans import (
    BASE_KINDS,
    Span,
    find_base_spans,
    find_candidate_spans,
)
from tests.builders import count_rows, make_df
from tests.llm.samples import (
    generate_text,
    load_sample_texts,
    make_documents_df,
    add_conflicting_columns,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a_@.+- (é0",
    "a@b.c",
    "1.2",
    ".255",
    "256",
    "0000",
    "4242 4242",
    "+1 555",
    "٣",
]


def brute_force_pii_spans(text):
    def is_valid(kind, value):
        digits = [int(char) for char in reversed(value) if char.isdigit()]
        if kind == "card":
            luhn_digits = "".join(
                str(digit * (1 + i % 2)) for i, digit in enumerate(digits)
            )
            return 12 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind in PATTERNS
        for match in re.finditer(PATTERNS[kind], text)
    )
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    docs = make_documents_df(spark, [generate_text(seed, 40) for seed in range(30)])
    return train_span_model(generate_synthetic_examples(docs))


def redacted(spark, model, texts):
    rows = redact(make_documents_df(spark, texts), model).orderBy("doc_id").collect()
    return [row.redacted for row in rows]


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=4, max_size=25).map("".join))
def test_base_rules_match_reference_regexes(text):
    assert sorted(
        find_base_spans(text), key=lambda span: span.start
    ) == brute_force_pii_spans(text)


def test_long_repetitive_input_is_scanned_in_linear_time():
    start_time = time.process_time()
    for fragment in ("a", "1", "a.", "1.", "+1", "@a", "=", "a:", "AB12"):
        assert find_base_spans(text := fragment * 100_000 + " @") is not None
        assert len(list(find_candidate_spans(text))) < 100_000
    assert time.process_time() - start_time < 30


def test_boosted_trees_learn_feature_interaction_and_are_calibrated():
    rng = np.random.default_rng(0)
    features = rng.integers(-3, 4, size=(9000, 4)).astype(float)
    labels = rng.random(9000) < np.where(
        (features[:, 0] > 0) ^ (features[:, 1] > 1), 0.9, 0.2
    )
    margins = fit_trees(features[:6000], labels[:6000], n_trees=15, depth=2).margins(
        features[6000:]
    )
    probabilities = sigmoid(
        np.polyval(fit_calibration(margins, labels[6000:]), margins)
    )
    assert probabilities[margins > 0].mean() == pytest.approx(0.9, abs=0.03)
    assert probabilities[margins < 0].mean() == pytest.approx(0.2, abs=0.03)


def test_precision_and_recall_on_held_out_examples(spark, model):
    examples = generate_synthetic_examples(
        make_documents_df(spark, [generate_text(5, 40, "es")]), 800, seed=1
    )
    rows = redact(
        make_documents_df(spark, [text for text, _ in examples]), model
    ).collect()
    true_spans = {
        (doc_id, *span) for doc_id, (_, spans) in enumerate(examples) for span in spans
    }
    predicted = {
        (row.doc_id, *span[:3]): span.base for row in rows for span in row.spans
    }
    model_spans = {span for span, is_base in predicted.items() if not is_base}
    assert len(true_spans.intersection(predicted)) > 0.95 * len(true_spans)
    assert len(true_spans & model_spans) > 0.95 * len(model_spans) > 300


def test_redaction_depends_on_context_and_format(spark, model):
    pii_cases = {
        "🙂 ann.b@mail.example.com or +1 (212) 555-0147.": "🙂 [EMAIL] or [PHONE].",
        "ask ann [at] example [dot] org today": "ask [EMAIL] today",
        "please call 2125550147 now": "please call [PHONE] now",
        "try (212) 555-0147 instead": "try [PHONE] instead",
        "from 10.1.2.254 4242424242424242 was used": "from [IP] [CARD] was used",
        "my ssn is 219-09-9999 ok": "my ssn is [NATIONAL_ID] ok",
        "pay DE89 3704 0044 0532 0130 00 soon": "pay [IBAN] soon",
        "with password=0a1b2c3d4e5f607182 set": "with password=[SECRET] set",
    }
    non_pii_texts = [
        "your order 2125550147 has shipped",
        "on 2021-03-14 it cost 1 250 000.50 in all",
        "see commit 0a1b2c3d4e5f60718293a4b5c6d7e8f901234567 for it",
        "Apache License, Version 2.0. Note: nothing else",
    ]
    assert redacted(spark, model, [*pii_cases, *non_pii_texts]) == [
        *pii_cases.values(),
        *non_pii_texts,
    ]


def test_handles_null_empty_duplicate_and_long_documents(spark, model):
    long_text = generate_text(1, 200_000)
    rows = [
        (1, None),
        (2, ""),
        *[(None, "1.2.3.4@x.yz")] * 2,
        (3, f"{long_text} a@b.cd"),
    ]
    result = redact(add_conflicting_columns(make_documents_df(spark, rows)), model)
    assert count_rows(result.selectExpr("doc_id", "redacted", "size(spans)")) == {
        (1, None, 0): 1,
        (2, "", 0): 1,
        (None, "[EMAIL]", 2): 2,
        (3, f"{long_text} [EMAIL]", 1): 1,
    }


def test_model_trains_on_empty_input(spark):
    model = train_span_model(
        generate_synthetic_examples(make_documents_df(spark, []), 300)
    )
    assert redacted(spark, model, []) == []


def test_labelled_examples_are_sampled_up_to_limit(spark):
    rows = [
        (f"call 555010{n}", [{"kind": "phone", "start": 5, "end": 12}])
        for n in range(9)
    ]
    labelled_df = make_df(
        spark, "text string, spans array<struct<kind string, start int, end int>>", rows
    )
    assert [spans for _, spans in sample_labelled_examples(labelled_df, 4)] == [
        [Span("phone", 5, 12)]
    ] * 4


def test_job_reports_base_spans_and_does_not_flag_plain_text(spark, sample_dir):
    texts = load_sample_texts(spark, sample_dir)
    rows = jobs.personal_data(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for doc_id, *counts, digest, spans in rows:
        base_spans = brute_force_pii_spans(texts[doc_id])
        serialized = [":".join(map(str, span)) for span in base_spans]
        assert counts == [
            sum(span[0] == kind for span in base_spans) for kind in BASE_KINDS
        ]
        assert digest == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        assert set(serialized) <= set(spans.split(","))
        assert bool(spans) == bool(
            base_spans or re.search('AKIA|password=|token = "', texts[doc_id])
        )
