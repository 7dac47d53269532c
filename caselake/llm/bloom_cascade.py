"""Exact membership tests against a large set without a join, using a Bloom filter cascade.

The first level stores the set's members, the second stores the first level's false positives, the
third stores the members that are false positives of the second, and so on until a level has no
false positives (Larisch et al., 2017). A key is a member if it passes an odd number of consecutive
levels. The result is exact for every key in the universe the cascade was built against, and takes
about ten bits per member.

Keys are hashed to 128-bit digests.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    col,
    sha2,
    substring,
    transform,
    unhex,
)

from caselake.llm.arrays import flatten_bytes, to_list_array, mix
from caselake.workspace import interim_tables

_BITS_PER_KEY = 10
_NUM_PROBES = 7


class CascadeTooLargeError(ValueError):
    """Raised when the cascade would be too large for every task to hold in memory."""


@dataclass(frozen=True)
class BloomCascade:
    """A Bloom filter cascade, with each level's bit array packed into 64-bit words."""

    levels: list[np.ndarray]

    def listed(self, keys: Column) -> Column:
        """Map an array of keys from the universe to a boolean array indicating membership."""

        def probe(digest_lists: pa.Array) -> pa.Array:
            digests = _split_digests(digest_lists.flatten())
            offsets = digest_lists.offsets.to_numpy()
            is_member = np.zeros(len(digests), bool)
            candidates = np.arange(len(digests))
            for level, bitset in enumerate(self.levels):
                candidates = candidates[
                    _might_contain(digests[candidates], level, bitset)
                ]
                is_member[candidates] ^= True
            return to_list_array(is_member, offsets - offsets[0])

        return arrow_udf(probe, "array<boolean>")(transform(keys, _hash_key))


def build_cascade(
    members_df: DataFrame, universe_df: DataFrame, max_bytes: int = 2**27
) -> BloomCascade:
    """Build a cascade from two single-column string DataFrames, ignoring nulls and duplicates.

    The universe is scanned once, and only keys that pass the first level are shuffled. Bits are
    set on the executors. Raises ``CascadeTooLargeError`` before building a level that would take
    the cascade over ``max_bytes``; the default fits about 90 million keys.
    """

    def to_digests(keys_df: DataFrame) -> DataFrame:
        return (
            keys_df.toDF("key").dropna().select(_hash_key(col("key")).alias("digest"))
        )

    levels = []
    with interim_tables(members_df.sparkSession) as materialize:
        included_df, excluded_df = materialize(
            to_digests(members_df).distinct()
        ), to_digests(universe_df)
        while n_keys := included_df.count():
            n_words = -(-n_keys * _BITS_PER_KEY // 64)
            if 8 * (n_words + sum(map(len, levels))) > max_bytes:
                raise CascadeTooLargeError(
                    f"the cascade needs more than {max_bytes} bytes"
                )
            levels.append(_build_level(included_df, len(levels), n_words))
            false_positives_df = (
                _filter_by_level(excluded_df, len(levels) - 1, levels[-1])
                .distinct()
                .exceptAll(included_df)
            )
            included_df, excluded_df = materialize(false_positives_df), included_df
    return BloomCascade(levels)


def _hash_key(key: Column) -> Column:
    return unhex(substring(sha2(key, 256), 1, 32))


def _split_digests(digests: pa.Array) -> np.ndarray:
    return flatten_bytes(digests)[0].view("<u8").reshape(-1, 2)


def _probe_positions(
    digests: np.ndarray, level: int, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit mask for each digest and probe. Seeds differ per level."""
    seeds = np.arange(level * _NUM_PROBES, (level + 1) * _NUM_PROBES, dtype=np.uint64)
    hashes = mix(mix(digests[:, :1] + seeds) ^ digests[:, 1:])
    return ((hashes >> 6) % n_words).view(np.int64), np.uint64(1) << (hashes & 63)


def _might_contain(digests: np.ndarray, level: int, bitset: np.ndarray) -> np.ndarray:
    word_idx, masks = _probe_positions(digests, level, len(bitset))
    return (bitset[word_idx] & masks).all(axis=1)


def _filter_by_level(
    digests_df: DataFrame, level: int, bitset: np.ndarray
) -> DataFrame:
    def passes_filter(digests: pa.Array) -> pa.Array:
        return pa.array(_might_contain(_split_digests(digests), level, bitset))

    return digests_df.filter(arrow_udf(passes_filter, "boolean")("digest"))


def _build_level(digests_df: DataFrame, level: int, n_words: int) -> np.ndarray:
    def emit_bit_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_idx, masks = _probe_positions(
                _split_digests(batch["digest"]), level, n_words
            )
            yield pa.record_batch(
                {"word": word_idx.ravel(), "bits": masks.ravel().view(np.int64)}
            )

    masks_df = digests_df.mapInArrow(emit_bit_masks, "word long, bits long")
    nonzero_words = masks_df.groupBy("word").agg(bit_or("bits")).toArrow()
    bitset = np.zeros(n_words, np.uint64)
    bitset[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy().view(np.uint64)
    return bitset
