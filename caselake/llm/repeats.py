"""Exact substring deduplication using suffix arrays.

A window is the ``min_length`` bytes starting at a given position. Building one suffix array over
the corpus would shuffle many times the corpus size, so suffixes are first partitioned into shards
such that duplicates are routed together:

1. A window's anchor (minimizer) is the minimum hash of its short substrings. Equal windows have
   equal anchors, and adjacent windows usually share one, so a run of them fits in one small row.
2. Runs whose anchor occurs only once cannot contain duplicates and are skipped.
3. The remaining runs are shuffled by anchor, with their bytes. Each shard's suffix array is built
   one bucket at a time. Equal windows are adjacent in it, and all but the earliest are duplicates.
4. A skewed anchor is salted across many shards. The first occurrence of each window in those
   shards goes through another pass, this time using the hash of the whole window as its anchor.

Anchors are only used for partitioning: duplicates are confirmed by comparing bytes. Among
identical texts only the first is scanned, since the others are removed in full.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from caselake.functions.expressions import digest
from caselake.llm.arrays import (
    GOLDEN_RATIO_64,
    group_start_mask,
    flatten_bytes,
    to_list_array,
    find_true_runs,
    mix,
    read_uint64_windows,
    counts_to_offsets,
    owners,
    concat_ranges,
    iter_text_blocks,
    rebatch_by_key,
    sliding_window_min,
)
from caselake.llm.documents import (
    DOC_KEY_COLUMNS,
    attach,
    document_key,
    releasing_shuffles,
    text_bytes,
)
from caselake.llm.suffix_array import iter_sorted_buckets
from caselake.operators.joins import skew_join, union_all
from caselake.workspace import interim_tables, materialize

_ANCHOR_BYTES = 32
_SCAN_WINDOWS = 2**15
_RUN_WINDOWS = 256
_SHARD_BYTES = 2**20

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_RUN_SCHEMA = "piece long, anchor long, first int, windows int, occurrences int"
_SEGMENT_SCHEMA = (
    "route long, _id long, _variant long, start long, salted boolean, bytes binary"
)
_RESULT_SCHEMA = "_id long, _variant long, start long, end long, bytes binary"


def remove_duplicate_substrings(
    docs: DataFrame, min_length: int = 100, crowd: int = 2048
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that also starts earlier.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document.
    Substrings are matched against the original input, may overlap, and never span documents. Adds:

    - ``removed``: the maximal removed spans, as byte offsets with an exclusive end;
    - ``kept_bytes``: exactly the remaining bytes;
    - ``kept_text``: the remaining complete characters, or null if the text is null.

    Texts shorter than ``min_length`` are unchanged, and long texts are never truncated.
    Duplicate rows count as one document, so they do not remove each other; see
    :mod:`caselake.llm.documents` for other edge cases. ``crowd`` is the number of runs
    above which an anchor is salted, and does not affect the result.
    """
    with_spans_df = attach(docs, find_duplicate_spans(docs, min_length, crowd))
    affected_bytes = when(col("removed").isNotNull(), text_bytes())
    kept_text = _remove_spans(affected_bytes, "removed", _drop_partial_characters).cast(
        "string"
    )
    return with_spans_df.withColumns(
        {
            "removed": coalesce("removed", array().cast(_SPANS_TYPE)),
            "kept_bytes": coalesce(
                _remove_spans(affected_bytes, "removed", bytes), text_bytes()
            ),
            "kept_text": coalesce(kept_text, "text"),
        }
    )


def find_duplicate_spans(
    docs: DataFrame, min_length: int = 100, crowd: int = 2048
) -> DataFrame:
    """Return ``DOC_KEY_COLUMNS`` and ``removed`` for each document with duplicate substrings.

    These are the spans that :func:`remove_duplicate_substrings` removes.
    """
    if min_length < 8 or crowd < 4:
        raise ValueError("min_length must be at least 8 and crowd at least 4")
    spark = docs.sparkSession
    pieces_df = docs.select(
        *document_key(), lit(0).cast("long").alias("start"), text_bytes().alias("bytes")
    )
    anchor_length = min(_ANCHOR_BYTES, max(8, min_length // 2))
    with releasing_shuffles(spark), interim_tables(spark) as store:
        span_dfs = [store(_find_exact_duplicates(pieces_df, min_length))]
        to_scan_df = skew_join(pieces_df, span_dfs[0], DOC_KEY_COLUMNS, "left_anti")
        while True:
            runs_df = _find_shared_runs(
                to_scan_df, min_length, anchor_length, crowd, store
            )
            results_df = store(_sort_suffixes(pieces_df, runs_df, min_length))
            span_dfs.append(results_df.filter(col("bytes").isNull()).drop("bytes"))
            to_scan_df = pieces_df = results_df.filter(col("bytes").isNotNull()).drop(
                "end"
            )
            anchor_length = min_length
            if pieces_df.isEmpty():
                break
        spans = collect_list(struct("start", "end"))
        merged_spans = arrow_udf(_merge_spans, _SPANS_TYPE)(spans).alias("removed")
        return materialize(
            union_all(span_dfs).groupBy(DOC_KEY_COLUMNS).agg(merged_spans), "repeats"
        )


def _find_exact_duplicates(texts_df: DataFrame, length: int) -> DataFrame:
    """Return a full-text span for each text of at least ``length`` bytes equal to an earlier one."""
    size = F.length("bytes").cast("long").alias("end")
    eligible_df = texts_df.filter(size >= length)
    digests_df = eligible_df.select(
        *DOC_KEY_COLUMNS, "start", size, digest("bytes").alias("content")
    ).distinct()
    earliest_df = digests_df.groupBy("content").agg(
        F.min(struct(*DOC_KEY_COLUMNS)).alias("first")
    )
    duplicates_df = skew_join(digests_df, earliest_df, ["content"]).filter(
        struct(*DOC_KEY_COLUMNS) != col("first")
    )
    return duplicates_df.select(*DOC_KEY_COLUMNS, "start", "end")


def _piece_id() -> Column:
    """Return a compact hash id for a piece of text. Collisions only cause extra sorting."""
    return xxhash64(*DOC_KEY_COLUMNS, "start").alias("piece")


def _find_shared_runs(
    pieces_df: DataFrame,
    length: int,
    anchor_length: int,
    crowd: int,
    store: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Collect each piece's runs with a non-unique anchor, and their shard keys, in ``stretches``."""
    with interim_tables(pieces_df.sparkSession) as store_temp:
        scan = partial(_scan_anchor_runs, length=length, anchor_length=anchor_length)
        runs_df = store_temp(
            pieces_df.select(_piece_id(), "bytes").mapInArrow(scan, _RUN_SCHEMA)
        )
        anchor_counts_df = runs_df.groupBy("anchor").agg(
            F.sum("occurrences").alias("total"), ceil(count("*") / crowd).alias("salts")
        )
        shared_anchors_df = store_temp(
            anchor_counts_df.filter(col("total") > 1).drop("total")
        )
        shard_key = xxhash64("anchor", pmod(xxhash64("piece", "first"), "salts"))
        is_salted = col("salts") > 1
        run = struct(
            shard_key.alias("route"), "first", "windows", is_salted.alias("salted")
        )
        piece_runs = collect_set(run).alias("stretches")
        return store(
            runs_df.join(shared_anchors_df, "anchor").groupBy("piece").agg(piece_runs)
        )


def _sort_suffixes(pieces_df: DataFrame, runs_df: DataFrame, length: int) -> DataFrame:
    """Return duplicate spans (with null ``bytes``) and the pieces that need another pass."""
    return (
        pieces_df.select("*", _piece_id())
        .join(runs_df, "piece")
        .mapInArrow(partial(_extract_segments, length=length), _SEGMENT_SCHEMA)
        .repartition("route")
        .sortWithinPartitions("route", *DOC_KEY_COLUMNS, "start")
        .mapInArrow(partial(_sort_shards, length=length), _RESULT_SCHEMA)
    )


def _scan_anchor_runs(
    batches: Iterator[pa.RecordBatch], length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in iter_text_blocks(batch["bytes"]):
            if np.diff(offsets).max() < length:
                continue
            change_positions, anchors = _find_anchor_changes(
                data, length, anchor_length
            )
            limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
            boundaries = np.sort(
                np.concatenate([change_positions, offsets[:-1], limits])
            )
            starts = boundaries[:-1]
            window_counts = np.diff(boundaries)
            piece_idx = np.searchsorted(offsets[:-1], starts, "right") - 1
            is_valid = (window_counts > 0) & (starts < limits[piece_idx])
            starts = starts[is_valid]
            window_counts = window_counts[is_valid]
            piece_idx = piece_idx[is_valid]
            anchors = anchors[np.searchsorted(change_positions, starts, "right") - 1]
            starts = starts - offsets[piece_idx]
            # Merge adjacent runs: in periodic text the anchor moves to an equal one every few bytes.
            group_starts = np.flatnonzero(
                group_start_mask(piece_idx, anchors, starts // _RUN_WINDOWS)
            )
            yield pa.record_batch(
                {
                    "piece": batch["piece"][rows].take(piece_idx[group_starts]),
                    "anchor": anchors[group_starts].view(np.int64),
                    "first": starts[group_starts].astype(np.int32),
                    "windows": np.add.reduceat(window_counts, group_starts).astype(
                        np.int32
                    ),
                    "occurrences": np.diff(group_starts, append=len(starts)).astype(
                        np.int32
                    ),
                }
            )


def _find_anchor_changes(
    data: np.ndarray, length: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets at which the anchor position changes, and the new anchors."""
    chunks = read_uint64_windows(data)[:-7]
    change_positions = []
    anchors = []
    prev_position = -1
    position_mask = np.uint64(2 ** (_SCAN_WINDOWS + length).bit_length() - 1)
    positions = np.arange(_SCAN_WINDOWS + length, dtype=np.uint64)
    for start in range(0, len(data) - length + 1, _SCAN_WINDOWS):
        hashes = mix(chunks[start : start + _SCAN_WINDOWS + length - 8].copy())
        hashed_bytes = 8
        while hashed_bytes < anchor_length:
            step = min(hashed_bytes, anchor_length - hashed_bytes)
            hashes = (
                hashes[:-step] * (GOLDEN_RATIO_64 + np.uint64(2 * hashed_bytes))
                + hashes[step:]
            )
            hashed_bytes += step
        packed = hashes & ~position_mask | positions[: len(hashes)]
        min_positions = (
            sliding_window_min(packed, length - anchor_length + 1) & position_mask
        ).view(np.int64)
        changed = np.flatnonzero(group_start_mask(min_positions))[
            int(start + min_positions[0] == prev_position) :
        ]
        change_positions.append(start + changed)
        anchors.append(hashes[min_positions[changed]])
        prev_position = start + min_positions[-1]
    return np.concatenate(change_positions), np.concatenate(anchors)


def _extract_segments(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in iter_text_blocks(batch["bytes"]):
            block, text = batch[rows], data.tobytes()
            runs = block["stretches"].flatten()
            piece_idx = owners(block["stretches"].offsets.to_numpy())
            run_offsets = runs.field("first").to_numpy()
            starts = offsets[piece_idx] + run_offsets
            ends = starts + runs.field("windows").to_numpy() + length - 1
            bounds = zip(
                starts.tolist(), np.minimum(ends, offsets[piece_idx + 1]).tolist()
            )
            yield pa.record_batch(
                {
                    "route": runs.field("route"),
                    **{name: block[name].take(piece_idx) for name in DOC_KEY_COLUMNS},
                    "start": block["start"].to_numpy()[piece_idx] + run_offsets,
                    "salted": runs.field("salted"),
                    "bytes": pa.array(
                        [text[start:end] for start, end in bounds], pa.binary()
                    ),
                }
            )


def _sort_shards(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for shard in rebatch_by_key(
        batches, "route", [*DOC_KEY_COLUMNS, "start"], _SHARD_BYTES
    ):
        text, offsets = flatten_bytes(shard["bytes"])
        segment_idx = owners(offsets)
        window_starts = concat_ranges(
            offsets[:-1], np.maximum(np.diff(offsets) - length + 1, 0)
        )
        doc_shifts = shard["start"].to_numpy() - offsets[:-1]
        corpus_shifts = (_document_ranks(shard) << 32) + doc_shifts
        is_duplicate = _mark_duplicate_windows(
            text, window_starts, corpus_shifts[segment_idx], length
        )
        is_salted = np.zeros(len(text), bool)
        is_salted[window_starts] = shard["salted"].to_numpy(zero_copy_only=False)[
            segment_idx[window_starts]
        ]

        for mask, is_final in (
            (is_duplicate, True),
            (is_salted & ~is_duplicate, False),
        ):
            starts, ends = find_true_runs(mask, offsets)
            row_idx, ends = segment_idx[starts], ends + length - 1
            span_bytes = (
                None if is_final else text[a:b].tobytes() for a, b in zip(starts, ends)
            )
            yield pa.record_batch(
                {
                    **{name: shard[name].take(row_idx) for name in DOC_KEY_COLUMNS},
                    "start": starts + doc_shifts[row_idx],
                    "end": ends + doc_shifts[row_idx],
                    "bytes": pa.array(span_bytes, pa.binary()),
                }
            )


def _mark_duplicate_windows(
    text: np.ndarray, window_starts: np.ndarray, corpus_shifts: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the windows that equal an earlier one.

    Adding ``corpus_shifts`` to a position in ``text`` gives its sort key in corpus order.
    """
    prefixes = np.ndarray(
        max(len(text) - length + 1, 0), f"S{length}", text, strides=(1,)
    )
    is_duplicate = np.zeros(len(text), bool)
    for suffixes in iter_sorted_buckets(text, window_starts):
        is_group_start = group_start_mask(prefixes[suffixes])
        positions = corpus_shifts[suffixes] + suffixes
        earliest = np.minimum.reduceat(positions, np.flatnonzero(is_group_start))
        is_duplicate[suffixes] = positions > earliest[np.cumsum(is_group_start) - 1]
    return is_duplicate


def _document_ranks(shard: pa.RecordBatch) -> np.ndarray:
    ids, variants = (shard[name].to_numpy() for name in DOC_KEY_COLUMNS)
    order = np.lexsort((variants, ids))
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(group_start_mask(ids[order], variants[order]))
    return ranks


def _merge_spans(lists: pa.Array) -> pa.Array:
    """Sort the spans in each list and merge those that overlap or are adjacent."""
    spans = lists.flatten()
    row_prefixes = owners(lists.offsets.to_numpy()) << 32
    starts, ends = (
        np.sort(spans.field(name).to_numpy() + row_prefixes)
        for name in ("start", "end")
    )
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    merged = pa.StructArray.from_arrays(
        [starts % 2**32, ends % 2**32], ["start", "end"]
    )
    return to_list_array(
        merged, counts_to_offsets(np.bincount(starts >> 32, minlength=len(lists)))
    )


def _remove_spans(
    text: Column, spans_col: str, clean_part: Callable[[bytes], bytes]
) -> Column:
    """Remove the spans from ``text``, apply ``clean_part`` to each remaining part and concatenate."""

    def remove_from_text(data: bytes, spans: list[dict]) -> bytes:
        starts = [0, *(span["end"] for span in spans)]
        ends = [*(span["start"] for span in spans), len(data)]
        return b"".join(clean_part(data[start:end]) for start, end in zip(starts, ends))

    def remove_from_batch(texts: pa.Array, lists: pa.Array) -> pa.Array:
        rows = zip(texts, lists.to_pylist())
        return pa.array(
            [spans and remove_from_text(data.as_py(), spans) for data, spans in rows],
            pa.binary(),
        )

    return arrow_udf(remove_from_batch, "binary")(text, spans_col)


def _drop_partial_characters(part: bytes) -> bytes:
    return part.decode(errors="ignore").encode()
