"""Tests for suffix sorting and substring deduplication against a brute-force reference."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caselake.llm import jobs
from caselake.llm.repeats import remove_duplicate_substrings
from caselake.llm.suffix_array import DIFFERENCE_COVER, PERIOD, iter_sorted_buckets
from tests.builders import count_rows
from tests.llm.samples import (
    collect_by_id,
    generate_text,
    load_sample_texts,
    make_documents_df,
    add_conflicting_columns,
)


def brute_force_remove_repeats(texts, length):
    """Yield the removed spans and the remaining bytes for each text, in order."""
    seen = set()
    for text in texts:
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                removed_mask[start : start + length] = b"\1" * length
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"\1+", removed_mask)]
        yield spans, bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )


def outcome(spark, texts, *args):
    rows = (
        remove_duplicate_substrings(make_documents_df(spark, texts), *args)
        .orderBy("doc_id")
        .collect()
    )
    return [(list(map(tuple, row.removed)), row.kept_bytes) for row in rows]


def test_difference_cover_generates_every_residue():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.text("ab\0é", min_size=1, max_size=5), st.integers(1, 90)),
        max_size=6,
    ),
    st.integers(1, 3),
    st.integers(1, 300),
)
def test_concatenated_buckets_equal_suffix_array(runs, stride, bucket_size):
    text = "".join(fragment * count for fragment, count in runs).encode() * 2
    positions = np.arange(0, len(text), stride)
    buckets = iter_sorted_buckets(np.frombuffer(text, np.uint8), positions, bucket_size)
    actual = [suffix for bucket in buckets for suffix in bucket]
    assert actual == sorted(positions, key=lambda start: text[start:])


def test_removes_only_duplicates_reaching_min_length_and_keeps_first_occurrence(spark):
    passage = generate_text(1, 60)[:100]
    texts = [
        f"<{passage}>",
        f"[{passage}]",
        f"({passage[:99]})",
        passage[:50],
        passage[50:],
    ]
    removed = [spans for spans, _ in outcome(spark, [*texts, "z" * 101])]
    assert removed == [[], [(1, 101)], [], [], [], [(1, 101)]]


@pytest.mark.parametrize(("length", "crowd"), [(100, 8192), (100, 8), (9, 64)])
def test_shared_periodic_and_long_texts_match_brute_force(spark, length, crowd):
    rng = random.Random(3)
    passages = [generate_text(seed, rng.randint(5, 60), "de") for seed in range(6)]
    passages += ["ab" * 130, "\0" * 140, "é" * 77]
    texts = [
        "".join(
            rng.choice([*passages, generate_text(rng.random(), 9)]) for _ in range(4)
        )
        for _ in range(90)
    ]
    long_text = generate_text(9, 40_000)
    texts += [*[generate_text(8, 50)[: length - 1], generate_text(7, 50)[:length]] * 2]
    texts += [
        None,
        "",
        *[passages[0] * 2] * 45,
        long_text + long_text[70_001:170_000],
        "x" * 70_000,
    ]
    assert outcome(spark, texts, length, crowd) == list(
        brute_force_remove_repeats(texts, length)
    )


def test_kept_text_drops_partial_utf8_characters(spark):
    passage = generate_text(2, 40)
    rows = collect_by_id(
        remove_duplicate_substrings(
            make_documents_df(spark, [f"ä{passage}é", f"xŤ{passage}èy", None])
        )
    )
    assert rows[1].kept_bytes == b"x\xc5\xa8y"
    assert [rows[1].kept_text, rows[2].kept_text, rows[2].kept_bytes] == [
        "xy",
        None,
        b"",
    ]


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    text = generate_text(4, 50)
    other_text = generate_text(5, 50)
    rows = [*[(1, text)] * 40, (None, text + "!"), (2, other_text), (2, text + "?")]
    result = remove_duplicate_substrings(
        add_conflicting_columns(make_documents_df(spark, rows)), crowd=8
    )
    assert count_rows(result, "doc_id", "kept_text", "_id") == {
        (1, text, "extra"): 40,
        (None, "!", "extra"): 1,
        (2, other_text, "extra"): 1,
        (2, "?", "extra"): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert outcome(spark, []) == []


def test_job_matches_brute_force_on_sample_corpus(spark, sample_dir):
    texts = load_sample_texts(spark, sample_dir)
    expected = {}
    for (doc_id, text), (spans, kept_bytes) in zip(
        texts.items(), brute_force_remove_repeats(texts.values(), 100)
    ):
        size = len(text.encode())
        expected[
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        ] = 1
    assert count_rows(jobs.repeated_passages(spark, sample_dir)) == expected
