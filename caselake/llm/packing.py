"""Hierarchical packing of documents into training sequences of several context sizes.

Documents longer than the largest context are first split into pieces. The pieces are
hash-partitioned into shards of a few million tokens, so that a large source or a long document
cannot cause task skew. In each shard:

1. Every piece is assigned to the smallest tier whose windows can hold it.
2. Tiers are packed from largest to smallest, and gaps are filled with pieces from smaller tiers.
3. Gaps that no whole piece fits are filled by splitting pieces from the emptiest windows.
4. Windows of the same tier and similar attention cost form a step, to balance load across devices.
"""

from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    rpad,
    struct,
    xxhash64,
)

from caselake.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    counts_to_offsets,
    concat_ranges,
    rebatch_by_key,
)
from caselake.llm.bpe import TOKEN_ID_DTYPE, Encoder, Trie, encodable_text
from caselake.llm.documents import DOC_KEY_COLUMNS, document_key, text_or_empty
from caselake.llm.vocabulary import Vocabulary

_ROW_BYTES = 256
# One task per shard up to this limit; beyond it, shards are distributed evenly across tasks.
_MAX_TASKS = 2**16
_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, token_ids binary"
)
_PLACEMENT_SCHEMA = "sequence_id long, offset long, context_size long, step_id long"


class PieceSlice(NamedTuple):
    """A slice of ``length`` tokens at offset ``skip`` in the shard's piece at index ``piece``."""

    piece: int
    skip: int
    length: int


@dataclass
class ContextWindow:
    """A fixed-size training sequence and the piece slices packed into it so far."""

    size: int
    parts: list[PieceSlice]

    @property
    def gap(self) -> int:
        return self.size - sum(part.length for part in self.parts)

    @property
    def cost(self) -> int:
        """Attention cost: the sum of squared part lengths, as attention never crosses parts."""
        return sum(part.length**2 for part in self.parts)


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    tiers: Sequence[int] = (256, 512, 1024),
    separator_id: int = 0,
    step_tokens: int = 8192,
    max_gap: int = 8,
    shard_bytes: int = 2**23,
) -> DataFrame:
    """Return one row per document piece, with its packed ``token_ids`` and sequence placement.

    A document is encoded as its token ids followed by ``separator_id``, ``doc_tokens`` in total.
    Each token belongs to exactly one piece, which covers ``length`` tokens from ``start``. The
    piece is placed at ``offset`` in ``sequence_id``, a window of ``context_size`` tokens. Only
    windows of the largest tier need padding: up to ``max_gap`` tokens, which is not worth a split,
    or more in one window per shard. A ``step_id`` groups windows of the same size totalling
    ``step_tokens``, except for the last step of each tier in a shard.

    A null or empty text yields only the separator. Duplicate rows are packed once, a null id is
    packed like any other, and other columns are ignored. Ties are broken by document order, so the
    result does not depend on the partitioning. Empty input returns no rows.
    """
    tiers = sorted(set(tiers))
    if not tiers or tiers[0] < 1 or step_tokens < tiers[-1]:
        raise ValueError(
            "tiers must be positive, and a step must hold a window of the longest"
        )
    total_bytes = (
        docs.agg(F.sum(octet_length(text_or_empty()) + _ROW_BYTES)).first()[0] or 0
    )
    n_shards = total_bytes // shard_bytes + 1
    # Use the narrowest dtype that holds every token id to reduce shuffle size.
    shuffle_dtype = np.min_scalar_type(max(len(vocabulary.birth_ranks), separator_id))
    trie = Trie.of(vocabulary)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary, trie)
        for batch in batches:
            for rows, ids, offsets in encoder.encode(batch["text"]):
                ids = np.insert(ids.astype(shuffle_dtype), offsets[1:], separator_id)
                yield _split_into_pieces(
                    batch[rows], ids, np.diff(offsets) + 1, tiers[-1]
                )

    def pack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in rebatch_by_key(batches, "shard", [*DOC_KEY_COLUMNS, "start"]):
            windows = plan_windows(shard["length"].to_pylist(), tiers, max_gap)
            yield _build_placement_batch(
                shard, group_into_steps(windows, step_tokens), shuffle_dtype
            )

    return (
        docs.select(
            *document_key(), col("doc_id").cast("long"), encodable_text().alias("text")
        )
        .mapInArrow(tokenize_and_split, f"_id long, _variant long, {_PIECE_SCHEMA}")
        .withColumn("shard", pmod(xxhash64(*DOC_KEY_COLUMNS, "start"), lit(n_shards)))
        .repartitionById(min(n_shards, _MAX_TASKS), col("shard").cast("int"))
        .sortWithinPartitions("shard", *DOC_KEY_COLUMNS, "start")
        .mapInArrow(pack_shards, f"{_PIECE_SCHEMA}, {_PLACEMENT_SCHEMA}")
    )


def assemble_sequences(pieces: DataFrame, padding_id: int = 0) -> DataFrame:
    """Return one row per sequence, with padded ``token_ids`` and attention mask ``lengths``."""
    parts = array_sort(collect_list(struct("offset", "length", "token_ids"))).alias(
        "parts"
    )
    sequences = pieces.groupBy("sequence_id", "step_id", "context_size").agg(parts)
    ids = aggregate("parts.token_ids", lit(b""), lambda acc, part: concat(acc, part))
    size_bytes = (col("context_size") * TOKEN_ID_DTYPE.itemsize).cast("int")
    padded_ids = rpad(
        ids, size_bytes, lit(np.array(padding_id, TOKEN_ID_DTYPE).tobytes())
    )
    assembled = sequences.withColumns(
        {"lengths": col("parts.length"), "token_ids": padded_ids}
    )
    return assembled.drop("parts")


def plan_windows(
    lengths: Sequence[int], tiers: Sequence[int], max_gap: int
) -> list[ContextWindow]:
    """Bin-pack pieces of the given ``lengths`` into windows. ``tiers`` must be ascending."""
    pool = _PiecePool(lengths, tiers[-1])
    finished = []
    underfilled = []
    for tier, smaller_tier in reversed(list(zip(tiers, [0, *tiers]))):
        allowed_gap = max_gap if tier == tiers[-1] else 0
        while pool.longest(tier) > smaller_tier:
            window = pool.fill(tier)
            (finished if window.gap <= allowed_gap else underfilled).append(window)
    return [*finished, *_fill_gaps_by_splitting(underfilled, tiers[-1])]


def group_into_steps(
    windows: list[ContextWindow], step_tokens: int
) -> Iterator[Sequence[ContextWindow]]:
    """Group windows of the same size and similar cost into steps of up to ``step_tokens``."""
    sorted_windows = sorted(windows, key=lambda window: (window.size, window.cost))
    for size, tier_windows in groupby(sorted_windows, key=lambda window: window.size):
        yield from batched(tier_windows, step_tokens // size)


def _fill_gaps_by_splitting(
    underfilled: list[ContextWindow], max_size: int
) -> Iterator[ContextWindow]:
    """Fill the fullest windows with parts from the emptiest, using at most one split per window."""
    queue = deque(sorted(underfilled, key=lambda window: window.gap))
    spare_parts = []
    while queue or spare_parts:
        window = queue.popleft() if queue else ContextWindow(max_size, [])
        while (gap := window.gap) and (spare_parts or queue):
            spare_parts = spare_parts or queue.pop().parts
            piece, skip, length = spare_parts.pop()
            window.parts.append(PieceSlice(piece, skip, min(length, gap)))
            if length > gap:
                spare_parts.append(PieceSlice(piece, skip + gap, length - gap))
        yield ContextWindow(max_size, window.parts) if window.gap else window


class _PiecePool:
    """Pieces not yet assigned to a window, indexed by length."""

    def __init__(self, lengths: Sequence[int], max_length: int):
        self._counts = np.bincount(lengths, minlength=max_length + 1)
        self._waiting = defaultdict(list)
        for piece, length in enumerate(lengths):
            self._waiting[length].append(PieceSlice(piece, 0, length))

    def longest(self, limit: int) -> int:
        """Return the largest available piece length up to ``limit``, or 0 if there is none."""
        return (
            limit
            if self._counts[limit]
            else np.flatnonzero(self._counts[:limit]).max(initial=0)
        )

    def fill(self, size: int) -> ContextWindow:
        """Start a window with the longest piece that fits, then greedily fill the remaining gap."""
        parts, gap, length = [], size, self.longest(size)
        while length:
            parts.append(self._waiting[length].pop())
            self._counts[length] -= 1
            gap -= length
            length = gap and (self._closing(gap) or self.longest(gap))
        return ContextWindow(size, parts)

    def _closing(self, gap: int) -> int:
        """Return a length that fills ``gap`` exactly, alone or with a second piece, or 0 if none.

        The most balanced pair is chosen, which saves the shortest pieces for the smallest gaps.
        """
        if self._counts[gap]:
            return gap
        longer = np.arange((gap + 1) // 2, gap)
        has_pair = (self._counts[longer] > 0) & (
            self._counts[gap - longer] > (2 * longer == gap)
        )
        return longer[has_pair][0] if has_pair.any() else 0


def _split_into_pieces(
    docs: pa.RecordBatch, ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // max_length)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    starts = max_length * concat_ranges(0, piece_counts)
    lengths = np.minimum(doc_lengths[doc_indices] - starts, max_length)
    return pa.record_batch(
        {
            **{
                name: docs[name].take(doc_indices)
                for name in [*DOC_KEY_COLUMNS, "doc_id"]
            },
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "token_ids": to_binary_array(ids, counts_to_offsets(lengths)),
        }
    )


def _build_placement_batch(
    shard: pa.RecordBatch,
    steps: Iterator[Sequence[ContextWindow]],
    shuffle_dtype: np.dtype,
) -> pa.RecordBatch:
    """Build one row per part, sorted by piece and skip to match the shard's token id order."""
    first_id = shard["shard"][0].as_py() << 32
    rows = []
    windows = (
        (step_id, window)
        for step_id, step in enumerate(steps, first_id)
        for window in step
    )
    for sequence_id, (step_id, window) in enumerate(windows, first_id):
        offset = 0
        for part in window.parts:
            rows.append((*part, sequence_id, offset, window.size, step_id))
            offset += part.length
    pieces, skips, lengths, *placement = np.array(sorted(rows), np.int64).T
    ids = (
        flatten_bytes(shard["token_ids"])[0].view(shuffle_dtype).astype(TOKEN_ID_DTYPE)
    )
    return pa.record_batch(
        {
            "doc_id": shard["doc_id"].take(pieces),
            "start": shard["start"].to_numpy()[pieces] + skips,
            "length": lengths,
            "doc_tokens": shard["doc_tokens"].take(pieces),
            "token_ids": to_binary_array(ids, counts_to_offsets(lengths)),
            **dict(
                zip(["sequence_id", "offset", "context_size", "step_id"], placement)
            ),
        }
    )
