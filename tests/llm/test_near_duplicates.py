"""Tests for MinHash signatures and near-duplicate grouping against a brute-force baseline."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from caselake.llm import jobs, near_duplicates
from caselake.llm.arrays import flatten_bytes
from caselake.llm.minhash import compute_shingle_sets, compute_signatures
from caselake.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.builders import count_rows
from tests.cross_check import assert_matches_sql, load_reference_sql
from tests.llm.samples import (
    generate_text,
    load_sample_texts,
    make_documents_df,
    add_conflicting_columns,
)

COLUMNS = "doc_id", "n_shingles", "component_id", "kept"


def shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_near_duplicates(texts, percent):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    components = {doc_id: doc_id for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        n_common = len(left & right)
        if n_common and 100 * n_common >= percent * (len(left) + len(right) - n_common):
            low, high = sorted([components[left_id], components[right_id]])
            components = {
                doc_id: low if root == high else root
                for doc_id, root in components.items()
            }
    return {
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root): 1
        for doc_id, root in components.items()
    }


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(["x", "y", ""])
    return " ".join(words)


@pytest.mark.parametrize("n_words", [8, 40, 1000])
def test_signatures_estimate_jaccard_similarity(n_words):
    errors = []
    for seed in range(60):
        text = generate_text(seed, n_words)
        pair = [text, f"{text} {generate_text(-seed - 1, n_words // 3)}"]
        left, right = compute_signatures(
            *compute_shingle_sets(*flatten_bytes(pa.array(pair)), 5), 125
        )
        assert left.all() and right.all()
        errors.append(
            (left == right).mean() - len(shingles(text)) / len(shingles(pair[1]))
        )
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.07


@pytest.mark.parametrize(("percent", "block_size"), [(85, 512), (80, 7)])
def test_sparse_clusters_and_transitive_chains_match_brute_force(
    spark, percent, block_size
):
    rng = random.Random(1)
    texts = [
        apply_random_edits(generate_text(0, 120), rng.randint(1, 5), rng)
        for _ in range(250)
    ]
    texts.append(generate_text(1, 100))
    for _ in range(40):
        texts.append(apply_random_edits(texts[-1], 1, rng))
    long_text = generate_text(2, 150_000)
    texts += [
        long_text,
        apply_random_edits(long_text, 500, rng),
        *[generate_text(3, 30)] * 100,
    ]
    texts += [
        None,
        "",
        " \n",
        "One two",
        "one\x0bTWO ",
        "one two three",
        "É",
        "é",
        "one\xa0two",
    ]
    rng.shuffle(texts)
    groups = group_near_duplicates(
        make_documents_df(spark, texts), percent, block_size=block_size
    )
    assert count_rows(groups, *COLUMNS) == brute_force_near_duplicates(
        dict(enumerate(texts)), percent
    )


def test_shared_boilerplate_scales_linearly_without_missing_duplicates(
    spark, monkeypatch
):
    def checked_tile_links(tile_assignments, *args):
        # Pairing all blocks would assign each of the 3,000 texts to over a thousand tiles.
        assert tile_assignments.count() < 3000 * 50
        return original_tile_links(tile_assignments, *args)

    original_tile_links = near_duplicates._tile_links
    monkeypatch.setattr(near_duplicates, "_tile_links", checked_tile_links)
    texts = [
        f"{generate_text(0, 200)} page{i} {generate_text(i, 20)}"
        for i in range(1, 3000)
    ]
    docs = make_documents_df(spark, [*texts, f"{texts[7]} more"])
    groups = group_near_duplicates(docs, 85, block_size=8)
    assert count_rows(groups.filter("NOT kept"), "doc_id", "component_id") == {
        (2999, 7): 1
    }


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 4))

    texts = [
        make_text("a", 100),
        make_text("a", 85),
        make_text("b", 100),
        make_text("b", 84),
    ]
    groups = group_near_duplicates(make_documents_df(spark, texts), 85)
    assert set(count_rows(groups, "doc_id", "component_id")) == {
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    }


def test_keeps_one_row_per_group_with_edge_case_rows(spark):
    text_a = generate_text(4, 90)
    text_b = generate_text(5, 90)
    text_c = generate_text(6, 90)
    rows = [
        (1, text_a),
        (1, text_a),
        (None, text_a),
        (1, text_b),
        (2, f"{text_b} end"),
        (None, text_c),
    ]
    deduplicated_df = drop_near_duplicates(
        add_conflicting_columns(make_documents_df(spark, [*rows, (3, None), (4, None)]))
    )
    expected = [(1, text_a), (1, text_b), (None, text_c), (3, None), (4, None)]
    assert count_rows(deduplicated_df, "doc_id", "text", "kept") == {
        (*row, "extra"): 1 for row in expected
    }


def test_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_job_matches_brute_force_and_sql_on_sample_corpus(spark, sample_dir):
    result = jobs.near_duplicate_groups(spark, sample_dir)
    assert count_rows(result) == brute_force_near_duplicates(
        load_sample_texts(spark, sample_dir), 85
    )
    assert_matches_sql(
        result, sample_dir, load_reference_sql(jobs.near_duplicate_groups)
    )
