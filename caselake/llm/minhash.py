"""Compute word shingles and MinHash signatures for blocks of texts."""

from itertools import pairwise

import numpy as np

from caselake.llm.arrays import (
    GOLDEN_RATIO_64,
    group_start_mask,
    hash_ngrams,
    find_true_runs,
    mix,
    counts_to_offsets,
    owners,
    concat_ranges,
    hash_words,
)


def compute_shingle_sets(
    data: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``size``-word shingles as a ragged array of sorted 64-bit hashes.

    Texts are split on ASCII whitespace and ASCII letters are lowercased. A text with fewer than
    ``size`` words produces a single shingle, and a text with no words produces none.
    """
    data = np.frombuffer(data.tobytes().lower(), np.uint8)
    starts, ends = find_true_runs((data != 32) & ((data < 9) | (data > 13)), offsets)
    n_words = np.diff(np.searchsorted(starts, offsets))
    # Zero-pad each text so that its shingles do not cross into the next text.
    padded_offsets = counts_to_offsets(n_words + size - 1)
    words = np.zeros(padded_offsets[-1], np.uint64)
    words[concat_ranges(padded_offsets[:-1], n_words)] = hash_words(data, starts, ends)
    counts = np.maximum(n_words - size + 1, n_words > 0)
    shingles = hash_ngrams(words, size)[concat_ranges(padded_offsets[:-1], counts)]
    bounds = counts_to_offsets(counts)
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    distinct_indices = np.flatnonzero(group_start_mask(shingles, owners(bounds)))
    return shingles[distinct_indices], np.searchsorted(distinct_indices, bounds)


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, n_bins: int
) -> np.ndarray:
    """Return a MinHash signature of ``n_bins`` values per sorted set, all zeros for an empty set.

    One-permutation hashing (Li, Owen and Zhang, 2012) splits the hash range into bins and keeps the
    minimum hash in each. Optimal densification (Shrivastava, 2017) then fills each empty bin from
    the first non-empty bin in its own random probe sequence, which is the same for all sets.
    """
    flat_bins = owners(offsets) * n_bins + ((shingles >> 32) * n_bins >> 32).view(
        np.int64
    )
    is_bin_min = group_start_mask(flat_bins)
    signatures = np.zeros((len(offsets) - 1, n_bins), np.uint64)
    filled = np.zeros(signatures.shape, bool)
    signatures.flat[flat_bins[is_bin_min]] = shingles[is_bin_min]
    filled.flat[flat_bins[is_bin_min]] = True

    probe_keys = mix(
        np.arange(1, n_bins**2 + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    ).reshape(n_bins, n_bins)
    rows, bins = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
    for probes in probe_keys.argsort(axis=0):
        if not len(rows):
            break
        hit = filled[rows, probes[bins]]
        signatures[rows[hit], bins[hit]] = signatures[rows[hit], probes[bins[hit]]]
        rows, bins = rows[~hit], bins[~hit]
    return signatures


def hash_lsh_bands(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Return an LSH bucket id per signature and band by hashing the band's index and values."""
    buckets = np.tile(np.arange(bands, dtype=np.uint64), (len(signatures), 1))
    for row in np.split(signatures, signatures.shape[1] // bands, axis=1):
        buckets = mix(buckets * GOLDEN_RATIO_64 + row)
    return buckets.view(np.int64)
