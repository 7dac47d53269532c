"""Detect licence texts and notices in documents using fingerprinting and local alignment.

Word trigrams from the templates are winnowed (Schleimer, Wilkerson and Aiken, 2003) into an
inverted index that is shipped with each task. Each index hit in a document votes for a template
and a diagonal, and word-level alignment runs only around diagonals with enough votes. The scan
makes a single pass over the texts and needs no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from caselake.llm.arrays import (
    flatten_bytes,
    hash_ngrams,
    find_true_runs,
    counts_to_offsets,
    iter_text_blocks,
    sliding_window_min,
    hash_words,
)
from caselake.llm.documents import text_bytes
from caselake.llm.license_templates import TEMPLATES, LicenseTemplate

_NGRAM_SIZE = 3
_WINNOWING_WINDOW = 4
_MIN_VOTE_SHARE = 0.1
_MAX_TEMPLATE_WORDS = 2_000_000
_MATCH, _MISS = 2, -1

_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "license_id": pa.string(),
            "family": pa.string(),
            "coverage": pa.float64(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
)


class Alignment(NamedTuple):
    """Positions of the matching words in the template and the text, plus the alignment score."""

    in_template: np.ndarray
    in_text: np.ndarray
    score: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.7,
) -> DataFrame:
    """Add a ``licenses`` column with every template match in the full ``text``, sorted by position.

    Each match holds the template's ``license_id`` and ``family``, the fraction of its words matched
    (``coverage``), and ``start`` and ``end`` offsets in code points. Matching ignores case,
    punctuation and line breaks. When matches overlap, the best fit is kept, with ties broken by
    template order.

    Null or empty texts have no matches. Rows are processed independently, so duplicates are
    preserved and empty input gives empty output. An existing ``licenses`` column is overwritten.
    Each template needs at least three words, and the total is capped at two million words to bound
    the index size.
    """
    index = _Index.of(templates)

    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for _, data, offsets in iter_text_blocks(texts):
                yield pa.array(
                    _scan_block(index, data, offsets, min_coverage), _MATCHES_TYPE
                )

    return docs.withColumn(
        "licenses",
        arrow_udf(scan_batches, from_arrow_type(_MATCHES_TYPE))(text_bytes()),
    )


def banded_alignment(
    template: np.ndarray, text: np.ndarray, diagonal: int, band: int
) -> Alignment:
    """Return the best local alignment (Smith-Waterman) within ``band`` words of a diagonal.

    Cell ``(i, j)`` of the score matrix compares template word ``i - 1`` with text word
    ``i - 1 + j + diagonal - band``.
    """
    cols = np.arange(2 * band + 1)
    positions = np.arange(len(template))[:, None] + cols + (diagonal - band)
    is_match = (text.take(positions, mode="clip") == template[:, None]) & (
        positions >= 0
    )
    is_match &= positions < len(text)
    match_scores = np.where(is_match, _MATCH, _MISS)
    scores = np.zeros((len(template) + 1, len(cols) + 1), np.int32)
    for row, prev_row in enumerate(scores[:-1]):
        best = np.maximum(prev_row[:-1] + match_scores[row], prev_row[1:] + _MISS).clip(
            0
        )
        # The gap penalty is linear, so skipping text words reduces to a running maximum.
        scores[row + 1, :-1] = np.maximum.accumulate(best - _MISS * cols) + _MISS * cols

    row, col = np.unravel_index(scores.argmax(), scores.shape)
    matched = []
    while scores[row, col] > 0:
        if scores[row, col] == scores[row - 1, col] + match_scores[row - 1, col]:
            row -= 1
            if is_match[row, col]:
                matched.append((row, positions[row, col]))
        elif scores[row, col] == scores[row - 1, col + 1] + _MISS:
            row, col = row - 1, col + 1
        else:
            col -= 1
    return Alignment(
        *np.array(matched[::-1], np.int64).reshape(-1, 2).T, int(scores.max())
    )


@dataclass(frozen=True)
class _IndexedTemplate:
    template: LicenseTemplate
    words: np.ndarray
    required: np.ndarray
    n_fingerprints: int


_Match = tuple[_IndexedTemplate, Alignment]


@dataclass(frozen=True)
class _Index:
    entries: list[_IndexedTemplate]
    fingerprints: pd.Index
    postings: list[
        list[tuple[int, int]]
    ]  # (entry index, word position) pairs per fingerprint

    @classmethod
    def of(cls, templates: Sequence[LicenseTemplate]) -> "_Index":
        entries, postings = [], defaultdict(list)
        for entry_idx, template in enumerate(templates):
            data, offsets = flatten_bytes(pa.array([template.text]))
            words, starts, _ = _words(data, offsets)
            if len(words) < _NGRAM_SIZE:
                raise ValueError(
                    f"a template of {template.license_id} has under {_NGRAM_SIZE} words"
                )
            ngrams = hash_ngrams(words, _NGRAM_SIZE)[: len(words) - _NGRAM_SIZE + 1]
            # Use a smaller window for short notices so some fingerprints survive a one-word edit.
            window = np.clip(len(ngrams) // 8, 1, _WINNOWING_WINDOW)
            selected = np.flatnonzero(
                np.isin(ngrams, sliding_window_min(ngrams, window))
            ).tolist()
            for pos in selected:
                postings[ngrams[pos]].append((entry_idx, pos))
            in_braces = np.cumsum(data == ord("{")) > np.cumsum(data == ord("}"))
            entries.append(
                _IndexedTemplate(
                    template, words, np.flatnonzero(in_braces[starts]), len(selected)
                )
            )
        if sum(len(entry.words) for entry in entries) > _MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"the templates have more than {_MAX_TEMPLATE_WORDS} words"
            )
        return cls(
            entries, pd.Index(list(postings), np.uint64), list(postings.values())
        )


def _words(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, start and end of each alphanumeric token, after lowercasing ASCII letters."""
    data = np.frombuffer(data.tobytes().lower(), np.uint8)
    is_word_byte = (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
    # These UTF-8 lead bytes start Latin-1 symbols and typographic quotes, dashes and bullets.
    for lead_byte, n_bytes in ((0xC2, 2), (0xE2, 3)):
        is_word_byte.put(
            np.flatnonzero(data == lead_byte)[:, None] + np.arange(n_bytes),
            False,
            mode="clip",
        )
    starts, ends = find_true_runs(is_word_byte, offsets)
    return hash_words(data, starts, ends), starts, ends


def _scan_block(
    index: _Index, data: np.ndarray, offsets: np.ndarray, min_coverage: float
) -> list:
    words, starts, ends = _words(data, offsets)
    word_offsets = np.searchsorted(starts, offsets)
    slots = index.fingerprints.get_indexer(hash_ngrams(words, _NGRAM_SIZE))
    positions = np.flatnonzero(slots >= 0)
    doc_indices = np.searchsorted(word_offsets, positions, "right") - 1

    hits = defaultdict(list)
    for doc, pos, slot in zip(
        doc_indices.tolist(),
        (positions - word_offsets[doc_indices]).tolist(),
        slots[positions],
    ):
        for entry_idx, template_pos in index.postings[slot]:
            hits[doc, entry_idx].append((pos - template_pos, pos))
    candidates = defaultdict(list)
    for (doc, entry_idx), pairs in sorted(hits.items()):
        entry, doc_words = (
            index.entries[entry_idx],
            words[word_offsets[doc] : word_offsets[doc + 1]],
        )
        if len(pairs) >= _MIN_VOTE_SHARE * entry.n_fingerprints:
            candidates[doc] += [
                (entry, m)
                for m in _find_template_matches(entry, doc_words, pairs, min_coverage)
            ]

    matches = [[] for _ in offsets[1:]]
    for doc, doc_candidates in candidates.items():
        char_offsets = counts_to_offsets(
            data[offsets[doc] : offsets[doc + 1]] & 0xC0 != 0x80
        )
        for entry, alignment in _select_best_matches(
            doc_candidates, word_offsets[doc + 1] - word_offsets[doc]
        ):
            first, last = word_offsets[doc] + alignment.in_text[[0, -1]]
            span = char_offsets[np.array([starts[first], ends[last]]) - offsets[doc]]
            coverage = len(alignment.in_template) / len(entry.words)
            license_id, family, _ = entry.template
            matches[doc].append((license_id, family, coverage, *span))
    return matches


def _find_template_matches(
    entry: _IndexedTemplate,
    words: np.ndarray,
    hits: list[tuple[int, int]],
    min_coverage: float,
) -> Iterator[Alignment]:
    """Yield non-overlapping matches of one template, given (diagonal, text position) hits."""
    diagonals, positions = np.array(sorted(hits)).T
    band = min(8 + len(entry.words) // 8, 128)
    votes = diagonals.searchsorted(diagonals + band, "right")
    votes -= diagonals.searchsorted(diagonals - band)
    has_min_votes = votes >= _MIN_VOTE_SHARE * entry.n_fingerprints
    unmatched_words = words.copy()
    exhausted_diagonals = set()
    for diagonal, pos in zip(
        diagonals[has_min_votes].tolist(), positions[has_min_votes].tolist()
    ):
        while unmatched_words[pos] and diagonal not in exhausted_diagonals:
            alignment = banded_alignment(entry.words, unmatched_words, diagonal, band)
            meets_coverage = len(alignment.in_template) >= max(
                1, min_coverage * len(entry.words)
            )
            if meets_coverage and np.isin(entry.required, alignment.in_template).all():
                unmatched_words[alignment.in_text[0] : alignment.in_text[-1] + 1] = 0
                yield alignment
            else:
                exhausted_diagonals.add(diagonal)


def _select_best_matches(candidates: list[_Match], n_words: int) -> list[_Match]:
    """Greedily select the best non-overlapping matches and return them sorted by position."""

    def match_cost(candidate: _Match) -> int:
        entry, alignment = candidate
        return len(entry.words) - len(alignment.in_template) - alignment.score

    covered, selected = np.zeros(n_words, bool), []
    for entry, alignment in sorted(candidates, key=match_cost):
        span = slice(alignment.in_text[0], alignment.in_text[-1] + 1)
        if not covered[span].any():
            covered[span] = True
            selected.append((entry, alignment))
    return sorted(selected, key=lambda match: match[1].in_text[0])
