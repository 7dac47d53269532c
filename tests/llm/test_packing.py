"""Tests that sequence packing is lossless, adds little padding and balances training steps."""

import zlib
from collections import defaultdict

import numpy as np

from caselake.llm import jobs
from caselake.llm.packing import assemble_sequences, pack_documents, plan_windows
from tests.builders import count_rows
from tests.llm.samples import (
    generate_text,
    load_sample_texts,
    make_documents_df,
    add_conflicting_columns,
)


def group_contiguous_pieces(pieces, key_col, offset_col):
    """Group pieces by document or sequence, asserting that each group is contiguous."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert piece[offset_col] == sum(
            previous.length for previous in groups[piece[key_col]]
        )
        groups[piece[key_col]].append(piece)
    return groups


def get_token_ids(pieces):
    return np.frombuffer(b"".join(piece.token_ids for piece in pieces), "<u4").tolist()


def plan_window_sizes(lengths, max_gap):
    windows = plan_windows(lengths, [4, 8, 16], max_gap)
    return [(window.size, [part.length for part in window.parts]) for window in windows]


def test_gaps_are_filled_from_shorter_tiers_and_short_windows_are_full():
    windows = plan_window_sizes([16, 13, 3, 6, 2, 4, 5], max_gap=0)
    assert windows == [(16, [16]), (16, [13, 3]), (8, [6, 2]), (4, [4]), (16, [5])]


def test_splits_documents_only_when_gap_exceeds_max_gap():
    assert plan_window_sizes([15, 11, 11, 11], 1) == [
        (16, [15]),
        (16, [11, 5]),
        (16, [11, 5]),
        (16, [1]),
    ]


def test_edge_case_rows_round_trip_regardless_of_partitioning(
    spark, vocabulary, library_ids
):
    texts = {doc_id: generate_text(doc_id, doc_id % 40) for doc_id in range(200)}
    texts |= {None: "no id", 300: None, 301: generate_text(0, 20_000)}
    docs = add_conflicting_columns(
        make_documents_df(spark, [*texts.items(), *[(7, texts[7])] * 50])
    )
    options = {"tiers": (16, 32, 64), "step_tokens": 256, "shard_bytes": 30_000}
    pieces = pack_documents(docs, vocabulary, **options)
    rows = pieces.collect()
    actual = {
        doc_id: get_token_ids(parts)
        for doc_id, parts in group_contiguous_pieces(rows, "doc_id", "start").items()
    }
    assert actual == {doc_id: [*library_ids(text), 0] for doc_id, text in texts.items()}
    assert count_rows(
        pack_documents(docs.repartition(5), vocabulary, **options)
    ) == count_rows(pieces)

    sequences = group_contiguous_pieces(rows, "sequence_id", "offset")
    assembled = assemble_sequences(pieces, padding_id=9).collect()
    assert len(assembled) == len(sequences)
    for row in assembled:
        token_ids = get_token_ids(sequences[row.sequence_id])
        assert get_token_ids([row]) == token_ids + [9] * (
            row.context_size - len(token_ids)
        )
        assert sum(row.lengths) == len(token_ids) <= row.context_size


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert pack_documents(make_documents_df(spark, []), vocabulary).collect() == []


def test_job_packs_sample_corpus_with_low_padding_and_balanced_steps(
    spark, sample_dir, library_ids
):
    rows = jobs.packed_pieces(spark, sample_dir).collect()
    pieces_by_doc = group_contiguous_pieces(rows, "doc_id", "start")
    for doc_id, text in load_sample_texts(spark, sample_dir).items():
        token_ids = np.array([*library_ids(text), 0], "<u4")
        assert sum(piece.length for piece in pieces_by_doc[doc_id]) == len(token_ids)
        for piece in pieces_by_doc[doc_id]:
            checksum = zlib.crc32(token_ids[piece.start : piece.start + piece.length])
            assert (piece.ids_crc32, piece.doc_tokens) == (checksum, len(token_ids))

    padding, step_costs = 0, defaultdict(list)
    for pieces in group_contiguous_pieces(rows, "sequence_id", "offset").values():
        size, num_tokens = pieces[0].context_size, sum(piece.length for piece in pieces)
        assert num_tokens == size or num_tokens < size == 1024
        padding += size - num_tokens
        step_costs[pieces[0].step_id, size].append(
            sum(piece.length**2 for piece in pieces)
        )
    assert padding < 0.005 * sum(row.length for row in rows)
    assert len({size for _, size in step_costs}) > 1
    assert len({step_id for step_id, _ in step_costs}) == len(step_costs)
    assert (
        sum(len(costs) * size != 8192 for (_, size), costs in step_costs.items()) <= 3
    )
    synchronized_cost = sum(max(costs) * len(costs) for costs in step_costs.values())
    assert synchronized_cost < 1.02 * sum(map(sum, step_costs.values()))
