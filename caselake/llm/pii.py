"""PII detection and redaction using boosted trees over high-recall candidate spans.

Permissive patterns generate overlapping candidates, boosted trees score each by its format and
context, and a calibrated threshold per kind filters them. Rule-based matches from
:func:`caselake.llm.pii_spans.find_base_spans` are always kept. Inference is a single pass over
the texts, without a shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce
from pyspark.sql.pandas.types import from_arrow_type

from caselake.llm.arrays import iter_text_blocks
from caselake.llm.boosting import BoostedTrees, fit_calibration, fit_trees, sigmoid
from caselake.llm.documents import text_bytes
from caselake.llm.pii_examples import Example
from caselake.llm.pii_spans import (
    KINDS,
    PREFILTER_PATTERN,
    Span,
    find_base_spans,
    find_candidate_spans,
    extract_span_features,
)

_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "probability": pa.float64(),
    "base": pa.bool_(),
}
_REDACTION_RESULT_TYPE = pa.struct(
    {"spans": pa.list_(pa.struct(_SPAN_FIELDS)), "redacted": pa.string()}
)


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees, their linear calibration, and the minimum probability to redact each kind."""

    trees: BoostedTrees
    calibration: np.ndarray
    thresholds: dict[str, float]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability that each candidate has the correct kind and exact boundaries."""
        return sigmoid(np.polyval(self.calibration, self.trees.margins(features)))


def train_span_model(
    examples: Sequence[Example], min_precision: float = 0.97
) -> SpanModel:
    """Train on two thirds of a bounded sample from :mod:`caselake.llm.pii_examples`.

    The remaining third is held out to calibrate the scores and to select, for each kind, the lowest
    threshold of at least 0.5 that reaches ``min_precision``. If no threshold does, that kind is
    detected by the base rules only.
    """
    candidates = [
        (
            extract_span_features(text, span),
            span in true_spans,
            span.kind,
            index % 3 == 0,
        )
        for index, (text, true_spans) in enumerate(examples)
        for span in dict.fromkeys(find_candidate_spans(text))
    ]
    if len({held_out for *_, held_out in candidates}) < 2:
        raise ValueError(
            "the examples hold too few candidates to fit and calibrate a model"
        )
    features, labels, kinds, held_out = map(np.array, zip(*candidates))
    trees = fit_trees(features[~held_out], labels[~held_out])
    margins, labels, kinds = (
        trees.margins(features[held_out]),
        labels[held_out],
        kinds[held_out],
    )
    calibration = fit_calibration(margins, labels)
    probabilities = sigmoid(np.polyval(calibration, margins))

    def select_threshold(kind: str) -> float:
        for threshold in np.arange(50, 100) / 100:
            selected = labels[(kinds == kind) & (probabilities >= threshold)]
            if len(selected) and selected.mean() >= min_precision:
                return float(threshold)
        return np.inf

    return SpanModel(
        trees, calibration, {kind: select_threshold(kind) for kind in KINDS}
    )


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add the detected PII ``spans`` and ``redacted``, the text with each replaced by ``[KIND]``.

    A span has a ``kind``, ``start`` and ``end`` in code points, a ``probability``, and a ``base``
    flag for rule-based matches. Spans are sorted by start, then by kind in ``KINDS`` order.
    Overlapping candidates are resolved by highest probability, then greatest length, then earliest
    start. Spans that still overlap, as base spans can, are merged into one redaction.

    Texts are not truncated. A null or empty text has no spans and is unchanged. Rows are processed
    independently, so duplicates are preserved and empty input returns no rows. Existing ``spans``
    and ``redacted`` columns are overwritten.
    """

    def redact_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows, *_ in iter_text_blocks(texts):
                yield _redact_block(texts[rows], model)

    result = arrow_udf(redact_batches, from_arrow_type(_REDACTION_RESULT_TYPE))(
        text_bytes()
    )
    return docs.withColumns(
        {"spans": result["spans"], "redacted": coalesce(result["redacted"], "text")}
    )


def _redact_block(block: pa.Array, model: SpanModel) -> pa.Array:
    matched_rows = pc.indices_nonzero(
        pc.match_substring_regex(block, PREFILTER_PATTERN)
    ).to_pylist()
    texts = {row: block[row].as_py().decode(errors="replace") for row in matched_rows}
    candidates = (
        (row, span)
        for row, text in texts.items()
        for span in find_candidate_spans(text)
    )
    accepted = defaultdict(dict)
    for chunk in batched(candidates, 4096):
        features = np.array(
            [extract_span_features(texts[row], span) for row, span in chunk]
        )
        for (row, span), probability in zip(
            chunk, model.probabilities(features).tolist()
        ):
            if probability >= model.thresholds[span.kind]:
                accepted[row][span] = probability

    results = [([], None)] * len(block)
    for row, text in texts.items():
        if spans := _select_spans(text, accepted[row]):
            results[row] = spans, _replace_spans(text, spans)
    return pa.array(results, _REDACTION_RESULT_TYPE)


def _select_spans(text: str, accepted: dict[Span, float]) -> list[tuple]:
    """Return the base spans plus the best mutually non-overlapping candidates that add coverage."""
    spans = []
    base_mask = np.zeros(len(text), bool)
    selected_mask = np.zeros(len(text), bool)
    for span in find_base_spans(text):
        spans.append((*span, 1.0, True))
        base_mask[span.start : span.end] = True
    for span in sorted(
        accepted, key=lambda s: (-accepted[s], s.start - s.end, s.start)
    ):
        span_slice = slice(span.start, span.end)
        if not base_mask[span_slice].all() and not selected_mask[span_slice].any():
            spans.append((*span, accepted[span], False))
            selected_mask[span_slice] = True
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def _replace_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, *_ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
