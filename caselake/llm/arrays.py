"""NumPy and Arrow helpers with which a task works on many texts at once.

A ragged array is a flat array with ``offsets``: item ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2**20
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string or binary array as ragged bytes. Nulls are empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """An array of lists of numbers as a ragged array."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def to_binary_array(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of each item of a ragged array."""
    bounds = pa.array(offsets * flat.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, bounds, pa.py_buffer(flat)]
    )


def to_list_array(flat: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """A ragged array as an array of lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)


def blocks(offsets: np.ndarray, size: int) -> Iterator[slice]:
    """Runs of items of a ragged array that hold at most ``size`` elements plus one item."""
    cuts = np.flatnonzero(group_start_mask(offsets[:-1] // size)).tolist()
    return (slice(first, last) for first, last in pairwise([*cuts, len(offsets) - 1]))


def iter_text_blocks(
    texts: pa.Array, size: int = BLOCK_BYTES
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Whole texts in blocks of about ``size`` bytes: each block's rows, bytes and offsets."""
    data, offsets = flatten_bytes(texts)
    for rows in blocks(offsets, size):
        bounds = offsets[rows.start : rows.stop + 1]
        yield rows, data[bounds[0] : bounds[-1]], bounds - bounds[0]


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """The offsets of items of the given sizes."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """For each element of a ragged array, the number of its item."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``arange(start, start + count)`` for each start and count, concatenated."""
    offsets = counts_to_offsets(counts)
    indexes = np.repeat(starts - offsets[:-1], counts)
    indexes += np.arange(offsets[-1])
    return indexes


def take_items(
    flat: np.ndarray, offsets: np.ndarray, items: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The chosen ``items`` of a ragged array, as a ragged array."""
    starts = offsets[items]
    counts = offsets[1:][items] - starts
    return flat[concat_ranges(starts, counts)], counts_to_offsets(counts)


def group_start_mask(*columns: np.ndarray) -> np.ndarray:
    """True for the first row and for each that differs in some column from the one before."""
    fresh = np.ones(len(columns[0]), bool)
    fresh[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return fresh


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, with the SplitMix64 finaliser."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def read_uint64_windows(data: np.ndarray, beyond: int = 0) -> np.ndarray:
    """The eight bytes from each position as a little-endian integer, with zeros past the end."""
    padded = np.concatenate([data, np.zeros(beyond + 8, np.uint8)])
    return np.ndarray(len(data) + beyond, "<u8", padded, strides=(1,))


def find_true_runs(
    marked: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true elements within the items of a ragged array."""
    edge = np.append(group_start_mask(marked), True)
    edge[offsets] = True
    return np.flatnonzero(marked & edge[:-1]), np.flatnonzero(marked & edge[1:]) + 1


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of all bytes of each word."""
    chunks = read_uint64_windows(data)
    lengths = ends - starts
    hashes = mix(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long = np.flatnonzero(lengths > 8)
    counts = (lengths[long] - 1) // 8
    word = np.repeat(long, counts)
    skip = 8 * concat_ranges(1, counts)
    tails = (
        chunks[starts[word] + skip]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word] - skip, 8)]
    )
    np.add.at(hashes, word, mix(mix(tails) + skip.view(np.uint64)))
    return mix(hashes + lengths.view(np.uint64) * GOLDEN_RATIO_64)


def hash_ngrams(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` word hashes from each position on, with zeros past the end."""
    grams = words.copy()
    for step in range(1, size):
        grams *= GOLDEN_RATIO_64
        grams[:-step] += words[step:]
    return mix(grams)


def sliding_window_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values, in a logarithmic number of passes."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch],
    key: str,
    distinct: Sequence[str] = (),
    min_bytes: int = 0,
) -> Iterator[pa.RecordBatch]:
    """Regroup batches that are sorted by the integer ``key`` so that no key's rows are split.

    Each result holds one key, or as many as it takes to reach ``min_bytes``. Of neighbouring
    rows that are equal in the key and in all ``distinct`` columns, if any are named, one stays.
    """

    def thinned(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = (batch[name].to_numpy() for name in (key, *distinct))
        return batch.filter(group_start_mask(*columns)) if distinct else batch

    held, held_bytes, last_key = [], 0, None
    for batch in map(thinned, filter(len, batches)):
        keys = batch[key].to_numpy()
        row_bytes = batch.nbytes / len(batch)
        starts = np.flatnonzero(group_start_mask(keys))[int(keys[0] == last_key) :]
        taken = 0
        for start in starts.tolist():
            if held_bytes + (start - taken) * row_bytes > min_bytes:
                yield thinned(pa.concat_batches([*held, batch[taken:start]]))
                held, held_bytes, taken = [], 0, start
        held.append(batch[taken:])
        held_bytes += (len(batch) - taken) * row_bytes
        last_key = keys[-1]
    if held:
        yield thinned(pa.concat_batches(held))
