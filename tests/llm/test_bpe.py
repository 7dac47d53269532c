"""Tests for the BPE encoder and decoder, using the tokenizers library as the reference."""

import hashlib
import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caselake.llm import bpe, jobs
from caselake.llm.arrays import take_items
from caselake.llm.vocabulary import load_vocabulary
from tests.builders import count_rows, make_df
from tests.llm.samples import (
    generate_text,
    load_sample_texts,
    make_documents_df,
    add_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t\r\0'sdtlma1.!=é中²",
    *(
        "  ",
        "\x1c",
        "\x85",
        "\xa0",
        "\u3000",
        "\u0301",
        "'re",
        "'ll",
        "'ve",
        "'S",
        "🙂",
        "the",
    ),
    *("<|endoftext|>", "<|endof", "text|>"),
]


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.Encoder(vocabulary, bpe.Trie.of(vocabulary))


def encode_texts(encoder, texts):
    blocks = encoder.encode(pa.array(texts, pa.string()))
    return [
        ids[start:end].tolist()
        for _, ids, offsets in blocks
        for start, end in pairwise(offsets)
    ]


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join) | st.text())
)
def test_encode_matches_reference_on_arbitrary_text(encoder, library_ids, texts):
    assert encode_texts(encoder, texts) == list(map(library_ids, texts))


def test_encodes_repeated_characters_and_very_long_words(encoder, library_ids):
    texts = [
        unit * repeats
        for unit in ("a", "=", "0", " ", "ab", "ÃÂ")
        for repeats in range(1, 80)
    ]
    texts += [
        generate_text(1, 9000).replace(" ", ""),
        "-" * 30_000,
        generate_text(2, 400_000, "de"),
    ]
    assert encode_texts(encoder, texts) == list(map(library_ids, texts))


def test_is_compatible_pair_matches_exact_merges(vocabulary):
    pairs = np.random.default_rng(0).integers(0, 4000, (20_000, 2))
    pairs[:4000] = np.arange(4000)[:, None]
    data, offsets = take_items(*vocabulary.spellings, pairs.ravel())
    slots = bpe.apply_merges(vocabulary, data, offsets[:-1:2], np.diff(offsets[::2]))
    unchanged = (slots[offsets[:-1]].reshape(-1, 2) == pairs).all(axis=1)
    assert 0.5 < unchanged.mean() < 0.99
    assert (bpe.is_compatible_pair(vocabulary, *pairs.T) == unchanged).all()


def test_encoder_corrects_wrong_proposals(encoder, library_ids):
    def propose_ids(word):
        data = np.frombuffer(word.encode(), np.uint8)
        slots = encoder.propose(data, np.array([0]), np.array([len(data)]))
        return slots[slots >= 0].tolist()

    words = generate_text(3, 200).split()
    assert {propose_ids(word) == library_ids(word) for word in words} == {True, False}
    assert encode_texts(encoder, words) == list(map(library_ids, words))


def test_edge_case_rows_round_trip(spark, vocabulary, library_ids):
    rows = [
        (1, "It's  5°"),
        (1, "It's  5°"),
        (None, "a<|endoftext|> b"),
        (2, None),
        (3, ""),
    ]
    docs = add_conflicting_columns(make_documents_df(spark, rows))
    result = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    collected = result.withColumn("ids", bpe.unpack_token_ids("token_ids")).collect()
    assert len(collected) == len(rows)
    for row in collected:
        assert (row.ids, row.n_tokens) == (library_ids(row.text), len(row.ids))
        assert (row.decoded, row.start) == (row.text or "", "extra")


def test_decode_matches_reference_on_invalid_utf8_and_unknown_ids(
    spark, vocabulary, tokenizer
):
    id_lists = [
        *np.random.default_rng(1).integers(90, 256, (300, 6)).tolist(),
        [50256, 99_999, 13],
    ]
    rows = [
        (tokenizer.decode(ids, False), np.array(ids, "<u4").tobytes())
        for ids in id_lists
    ]
    encoded_df = make_df(
        spark, "expected string, token_ids binary", [*rows, ("", None)]
    )
    assert (
        bpe.decode(encoded_df, vocabulary).filter("NOT expected <=> decoded").collect()
        == []
    )


def test_empty_input(spark, vocabulary):
    assert (
        bpe.decode(
            bpe.encode(make_documents_df(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="plain byte-level"):
        load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_job_digests_match_reference_on_sample_corpus(spark, sample_dir, library_ids):
    expected = {}
    for doc_id, text in load_sample_texts(spark, sample_dir).items():
        ids = np.array(library_ids(text), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids.tobytes(), text.encode())
        )
        expected[doc_id, len(ids), *digests] = 1
    assert count_rows(jobs.token_round_trip(spark, sample_dir)) == expected
