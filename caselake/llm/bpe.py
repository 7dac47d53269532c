"""Byte-level BPE encoding (speculate, then verify) and decoding.

A token sequence is the BPE encoding of its bytes if and only if every token encodes to itself and
every adjacent pair encodes to that pair. Greedy longest-match therefore proposes tokens for all
uncached words in a block, the pairs are verified in bulk, and only words with an invalid pair fall
back to exact merging. The ids match those of the tokenizers library without added special tokens.

Token ids are packed as little-endian unsigned 32-bit integers, the format used by training files.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, length, make_valid_utf8

from caselake.llm.arrays import (
    BLOCK_BYTES,
    to_binary_array,
    group_start_mask,
    flatten_bytes,
    to_list_array,
    owners,
    concat_ranges,
    take_items,
    iter_text_blocks,
)
from caselake.llm.documents import text_or_empty
from caselake.llm.pretokenizer import PreTokenizer
from caselake.llm.vocabulary import Vocabulary

TOKEN_ID_DTYPE = np.dtype("<u4")

_LONG_WORD_BYTES = 64
_WORD_CACHE_SIZE = 2**18


def encode(
    docs: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Tokenize ``text`` without truncation, adding packed ``token_ids`` and ``n_tokens``.

    ``round_trip`` also adds ``decoded`` as :func:`decode` would, without a second Python worker.

    Null or empty text yields no tokens, special token strings map to their ids, and invalid
    UTF-8 is read as U+FFFD. Texts and words may be of any length. Rows are encoded independently,
    so duplicates are preserved. Existing columns with the same name as an output column are
    overwritten. Empty input returns an empty DataFrame.
    """
    trie = Trie.of(vocabulary)
    field_names = ["ids", "spelled"] if round_trip else ["ids"]

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary, trie)
        for texts in batches:
            for _, ids, offsets in encoder.encode(texts):
                decoded_fields = (
                    [_decode_to_bytes(vocabulary, ids, offsets)] if round_trip else []
                )
                packed = to_binary_array(ids.astype(TOKEN_ID_DTYPE), offsets)
                yield pa.StructArray.from_arrays([packed, *decoded_fields], field_names)

    result = arrow_udf(
        encode_batches, ", ".join(f"{name} binary" for name in field_names)
    )(encodable_text())
    n_tokens = (length(result["ids"]) / TOKEN_ID_DTYPE.itemsize).cast("long")
    decoded_cols = {"decoded": _bytes_to_text(result["spelled"])} if round_trip else {}
    return docs.withColumns(
        {"token_ids": result["ids"], "n_tokens": n_tokens, **decoded_cols}
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the packed ``token_ids`` into a ``decoded`` column, including special tokens.

    Null decodes to an empty string, unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for packed in batches:
            for _, data, offsets in iter_text_blocks(packed):
                yield _decode_to_bytes(
                    vocabulary,
                    data.view(TOKEN_ID_DTYPE),
                    offsets // TOKEN_ID_DTYPE.itemsize,
                )

    return df.withColumn(
        "decoded", _bytes_to_text(arrow_udf(decode_batches, "binary")("token_ids"))
    )


def _decode_to_bytes(
    vocabulary: Vocabulary, ids: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    token_bytes, token_offsets = vocabulary.spellings
    unknown_id = len(token_offsets) - 1
    token_offsets = np.append(token_offsets, token_offsets[-1])
    data, byte_offsets = take_items(
        token_bytes, token_offsets, np.minimum(ids, unknown_id)
    )
    return to_binary_array(data, byte_offsets[offsets])


def _bytes_to_text(decoded_bytes: Column) -> Column:
    return make_valid_utf8(decoded_bytes.cast("string"))


def unpack_token_ids(token_ids: Column | str) -> Column:
    """Convert packed token ids to an integer array column."""

    def unpack(packed: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(packed)
        return to_list_array(
            data.view(TOKEN_ID_DTYPE).astype(np.int32),
            offsets // TOKEN_ID_DTYPE.itemsize,
        )

    return arrow_udf(unpack, "array<int>")(token_ids)


def encodable_text() -> Column:
    """Return the document text as valid UTF-8, as required by :class:`Encoder`."""
    return make_valid_utf8(text_or_empty())


@dataclass(frozen=True)
class Trie:
    """Byte trie of tokens that encode to themselves. Edge ``i`` leads to node ``i + 1``; 0 is the root."""

    edges: pd.Index  # parent node << 8 | byte
    tokens: np.ndarray  # id of the token ending at each node, or -1

    @classmethod
    def of(cls, vocabulary: Vocabulary) -> "Trie":
        data, offsets = vocabulary.spellings
        merged = apply_merges(vocabulary, data, offsets[:-1], np.diff(offsets))
        token_bytes = data.tobytes()
        token_offsets = offsets.tolist()
        edges = {}
        token_by_node = {}
        for token in merged[merged == owners(offsets)].tolist():
            node = 0
            for byte in token_bytes[token_offsets[token] : token_offsets[token + 1]]:
                node = edges.setdefault(node << 8 | byte, len(edges) + 1)
            token_by_node[node] = token
        tokens = np.array(
            [token_by_node.get(node, -1) for node in range(len(edges) + 1)], np.int32
        )
        return cls(pd.Index(list(edges)), tokens)


class Encoder:
    """Per-task BPE encoder with a bounded word cache, which frequent words tend to fill first.

    Intermediate results are ``slots`` arrays: the token id at each token's first byte, else -1.
    """

    def __init__(self, vocabulary: Vocabulary, trie: Trie):
        self._vocabulary, self._trie = vocabulary, trie
        self._token_sizes = np.diff(vocabulary.spellings[1])
        self._splitter = PreTokenizer(vocabulary.special_ids)
        self._words = pa.array(vocabulary.special_ids.keys(), pa.binary())
        self._ids = np.array(list(vocabulary.special_ids.values()), np.int32)
        self._offsets = np.arange(len(self._ids) + 1)

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the row slice and token ids (as a ragged array) for each block of ``texts``."""
        for rows, data, offsets in iter_text_blocks(texts, 2 * BLOCK_BYTES):
            word_bounds = self._splitter.bounds(data, offsets)
            n_cached = len(self._words)
            words = pa.concat_arrays(
                [self._words, to_binary_array(data, word_bounds)]
            ).dictionary_encode()
            new_ids, new_offsets = self._encode_words(
                *flatten_bytes(words.dictionary[n_cached:])
            )
            word_ids = np.concatenate([self._ids, new_ids])
            word_offsets = np.concatenate(
                [self._offsets, new_offsets[1:] + len(self._ids)]
            )
            if n_cached < _WORD_CACHE_SIZE and len(word_ids) < 8 * _WORD_CACHE_SIZE:
                self._words, self._ids, self._offsets = (
                    words.dictionary,
                    word_ids,
                    word_offsets,
                )
            ids, id_offsets = take_items(
                word_ids, word_offsets, words.indices.to_numpy()[n_cached:]
            )
            yield rows, ids, id_offsets[np.searchsorted(word_bounds, offsets)]

    def _encode_words(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        starts, sizes = offsets[:-1], np.diff(offsets)
        is_short = sizes <= _LONG_WORD_BYTES
        slots = self.propose(data, starts[is_short], sizes[is_short])

        positions = np.flatnonzero(slots >= 0)
        tokens = slots[positions]
        word_idx = owners(offsets)[positions]
        pair_idx = np.flatnonzero(word_idx[1:] == word_idx[:-1])
        compatible = is_compatible_pair(
            self._vocabulary, tokens[pair_idx], tokens[pair_idx + 1]
        )
        needs_fallback = (
            np.bincount(word_idx[pair_idx[~compatible]], minlength=len(starts)) > 0
        )

        exact_slots = apply_merges(
            self._vocabulary, data, starts[needs_fallback], sizes[needs_fallback]
        )
        slots = np.where(np.repeat(needs_fallback, sizes), exact_slots, slots)
        # Long words skip speculation: it almost always fails and would stall the whole block.
        for start, end in zip(starts[~is_short], offsets[1:][~is_short]):
            slots[start:end] = self._merge_long_word(data[start:end])
        positions = np.flatnonzero(slots >= 0)
        return slots[positions], np.searchsorted(positions, offsets)

    def propose(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return the greedy longest-match slots, using a trie traversal vectorized across words."""
        slots = np.full(len(data), -1, np.int32)
        ends = starts + sizes
        while len(starts):
            token_starts = starts
            cursors = starts
            limits = ends
            nodes = np.zeros_like(starts)
            while len(token_starts):
                nodes = self._trie.edges.get_indexer(nodes << 8 | data[cursors]) + 1
                tokens = self._trie.tokens[nodes]
                cursors = cursors + 1
                matched = np.flatnonzero(tokens >= 0)
                slots[token_starts[matched]] = tokens[matched]
                active = np.flatnonzero((nodes > 0) & (cursors < limits))
                token_starts = token_starts[active]
                cursors = cursors[active]
                limits = limits[active]
                nodes = nodes[active]
            starts = starts + self._token_sizes[slots[starts]]
            unfinished = np.flatnonzero(starts < ends)
            starts = starts[unfinished]
            ends = ends[unfinished]
        return slots

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._vocabulary.pairs.tolist())}

    def _merge_long_word(self, word: np.ndarray) -> list[int]:
        """Apply exact BPE to one word using a heap, in ``O(n log n)`` time."""
        slots = self._vocabulary.byte_ids[word].tolist()
        prev_pos = list(range(-1, len(slots)))
        next_pos = list(range(1, len(slots) + 1))
        heap: list[tuple[int, int]] = []

        def rank_at(pos: int) -> int | None:
            if pos < 0 or slots[pos] < 0 or next_pos[pos] == len(slots):
                return None
            return self._rank_of_pair.get(slots[pos] << 32 | slots[next_pos[pos]])

        def push_candidates(*positions: int) -> None:
            for pos in positions:
                if (rank := rank_at(pos)) is not None:
                    heapq.heappush(heap, (rank, pos))

        push_candidates(*range(len(slots)))
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank_at(pos) == rank:
                slots[pos], slots[next_pos[pos]] = (
                    int(self._vocabulary.merged_ids[rank]),
                    -1,
                )
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidates(prev_pos[pos], pos)
        return slots


def is_compatible_pair(
    vocabulary: Vocabulary, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Check whether each pair of self-encoding tokens is the BPE encoding of its combined bytes.

    Merges adjacent to the token boundary are undone in reverse order. A pair is incompatible if
    at any step the two tokens at the boundary would have merged before the merge just undone.
    """
    compatible = np.ones(len(left), bool)
    pending = np.arange(len(left))
    rank_limits = np.full(len(left), vocabulary.never)
    pairs = vocabulary.pairs.to_numpy()
    while len(pending):
        crosses_boundary = vocabulary.ranks(left, right) < rank_limits
        compatible[pending[crosses_boundary]] = False
        right_ranks = vocabulary.birth_ranks[right]
        last_ranks = np.maximum(vocabulary.birth_ranks[left], right_ranks)
        active = np.flatnonzero(~crosses_boundary & (last_ranks >= 0))
        pending = pending[active]
        last_ranks = last_ranks[active]
        # Rank ties go to the leftmost merge, so a boundary merge precedes one to its right.
        undo_right = right_ranks[active] == last_ranks
        merge_pairs = pairs[last_ranks]
        rank_limits = last_ranks + undo_right
        left = np.where(undo_right, left[active], merge_pairs & 0xFFFFFFFF)
        right = np.where(undo_right, merge_pairs >> 32, right[active])
    return compatible


def apply_merges(
    vocabulary: Vocabulary, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return the exact BPE slots for the words, applying each word's lowest-rank merge per iteration."""
    slots = np.full(len(data), -1, np.int32)
    positions = concat_ranges(starts, sizes)
    word_idx = np.repeat(np.arange(len(starts), dtype=np.int32), sizes)
    slots[positions] = vocabulary.byte_ids[data[positions]]
    ranks = np.full(len(positions), vocabulary.never, np.int32)
    stale = np.arange(len(positions))
    while len(positions):
        ranks[stale] = vocabulary.never
        stale = stale[stale < len(positions) - 1]
        stale = stale[word_idx[stale] == word_idx[stale + 1]]
        ranks[stale] = vocabulary.ranks(
            slots[positions[stale]], slots[positions[stale + 1]]
        )

        word_starts = np.flatnonzero(group_start_mask(word_idx))
        min_ranks = np.repeat(
            np.minimum.reduceat(ranks, word_starts),
            np.diff(word_starts, append=len(word_idx)),
        )
        is_active = min_ranks < vocabulary.never
        to_merge = np.flatnonzero(is_active & (ranks == min_ranks))
        # When identical pairs overlap, as in "aaaa", merge only every other pair.
        run_starts = np.maximum.accumulate(
            to_merge * (np.diff(to_merge, prepend=-2) > 1)
        )
        to_merge = to_merge[(to_merge - run_starts) & 1 == 0]
        slots[positions[to_merge]], slots[positions[to_merge + 1]] = (
            vocabulary.merged_ids[ranks[to_merge]],
            -1,
        )

        changed = np.zeros(len(positions), bool)
        changed[to_merge] = changed[to_merge - 1] = True
        is_active[to_merge + 1] = False
        active = np.flatnonzero(is_active)
        positions = positions[active]
        word_idx = word_idx[active]
        ranks = ranks[active]
        stale = np.flatnonzero(changed[active])
    return slots
