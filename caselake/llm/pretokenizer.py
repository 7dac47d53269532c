r"""Pre-tokenization for byte-level BPE, vectorized over blocks of bytes.

Word boundaries fall where the character class changes, with adjustments for whitespace and
contractions. This reproduces the matches of the following regex without running it::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
import sys
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from caselake.llm.arrays import group_start_mask

_UNKNOWN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
_CHAR_CLASS_EXAMPLES = {_LETTER: "a", _NUMBER: "1", _OTHER: "!", _SPACE: "\n"}
# Suffixes that form a single word with the preceding apostrophe.
_CONTRACTIONS = b"s", b"t", b"re", b"ve", b"m", b"ll", b"d"


class PreTokenizer:
    """Splits texts into words. Each occurrence of a special token is a separate word."""

    def __init__(self, special_tokens: Iterable[bytes]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._classes = np.zeros(sys.maxunicode + 1, np.uint8)
        self._ascii_classes = (
            self._classes_of(np.arange(128)).tobytes().ljust(256, b"\0")
        )

    def bounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of all word boundaries in a ragged array of UTF-8 texts."""
        raw = data.tobytes()
        special_spans = self._special_spans(raw, offsets)
        hard_boundaries = np.zeros(len(data) + 1, bool)
        hard_boundaries[offsets] = hard_boundaries[special_spans.ravel()] = True
        classes = self._byte_classes(data, raw)
        boundaries = np.append(group_start_mask(classes), True) | hard_boundaries

        # Split off the last whitespace character before a word; a plain space joins that word.
        is_whitespace = classes == _SPACE
        last_whitespace = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~hard_boundaries[1:-1]
        )
        boundaries[last_whitespace + 1] = data[last_whitespace] != ord(" ")
        for _ in range(2):
            last_whitespace -= data[last_whitespace] & 0xC0 == 0x80
        boundaries[last_whitespace] = True

        apostrophes = np.flatnonzero((data == ord("'")) & boundaries[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for i, byte in enumerate(suffix, 1):
                matches = matches[~hard_boundaries[matches + i]]
                matches = matches[data[matches + i] == byte]
            boundaries[matches + 1], boundaries[matches + 1 + len(suffix)] = False, True

        for start, end in special_spans.tolist():
            boundaries[start + 1 : end] = False
        return np.flatnonzero(boundaries)

    def _special_spans(self, raw: bytes, offsets: np.ndarray) -> np.ndarray:
        text_ranges = pairwise(offsets.tolist()) if self._special.search(raw) else ()
        spans = [
            match.span()
            for text_range in text_ranges
            for match in self._special.finditer(raw, *text_range)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _byte_classes(self, data: np.ndarray, raw: bytes) -> np.ndarray:
        classes = np.frombuffer(raw.translate(self._ascii_classes), np.uint8).copy()
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        classes[non_ascii] = self._classes_of(code_points)[
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]
        return classes

    def _classes_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify and cache code points using ``tokenizers``, so its Unicode version applies."""
        split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code_point in np.unique(
            code_points[self._classes[code_points] == _UNKNOWN]
        ).tolist():
            self._classes[code_point] = next(
                char_class
                for char_class, example in _CHAR_CLASS_EXAMPLES.items()
                if len(split(example + chr(code_point))) == 1
            )
        return self._classes[code_points]
