"""Lookup tables for a byte-level BPE tokenizer, loaded from a Hugging Face ``tokenizers`` file."""

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from caselake.llm.arrays import flatten_bytes

DEFAULT_FILE = "byte_bpe_50k.json"


@dataclass(frozen=True)
class Vocabulary:
    """BPE tokens and merges. A merge's rank is its index in the list, and lower ranks apply first.

    The size depends only on the tokenizer file (a few megabytes), not on the corpus.
    """

    spellings: tuple[np.ndarray, np.ndarray]  # token id -> bytes, as a ragged array
    byte_ids: np.ndarray  # byte value -> token id
    special_ids: dict[bytes, int]
    pairs: pd.Index  # merge rank -> left id << 32 | right id
    merged_ids: np.ndarray  # merge rank -> id of the resulting token
    birth_ranks: np.ndarray  # token id -> rank of the merge that produces it, or -1

    @property
    def never(self) -> int:
        """The sentinel rank for pairs that have no merge."""
        return len(self.pairs)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of token ids."""
        pair_ranks = self.pairs.get_indexer(left.astype(np.int64) << 32 | right)
        pair_ranks[pair_ranks < 0] = self.never
        return pair_ranks


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a tokenizer file, by default ``DEFAULT_FILE`` in the ``$TOKENIZER_DIR`` directory.

    The file is only needed on the submitting machine. Settings that this encoder cannot reproduce
    exactly, such as normalisation or dropout, raise ``ValueError``.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("give the path of a tokenizer file, or set TOKENIZER_DIR")
    spec = json.loads(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_bytes()
    )
    _validate_tokenizer_spec(spec)
    token_to_id = spec["model"]["vocab"]
    alphabet = _byte_level_alphabet()
    special_ids = {
        token["content"].encode(): token["id"] for token in spec["added_tokens"]
    }
    id_to_bytes = {token_id: text for text, token_id in special_ids.items()}
    char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
    for token, token_id in token_to_id.items():
        if token_id not in id_to_bytes:
            id_to_bytes[token_id] = token.translate(char_to_byte).encode("latin-1")

    merges = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in spec["model"]["merges"]
    )
    left, right, merged = np.array(
        [(token_to_id[a], token_to_id[b], token_to_id[a + b]) for a, b in merges]
    ).T
    rank_by_id = np.full(max(id_to_bytes) + 1, -1)
    ranks = np.arange(len(merged))
    rank_by_id[merged] = ranks
    in_order = np.maximum(rank_by_id[left], rank_by_id[right]) < ranks
    if not (in_order & (rank_by_id[merged] == ranks)).all():
        raise ValueError(
            "every token must come from one merge, which follows those of its parts"
        )
    return Vocabulary(
        spellings=flatten_bytes(
            pa.array(map(id_to_bytes.get, range(len(rank_by_id))), pa.binary())
        ),
        byte_ids=np.array([token_to_id[char] for char in alphabet], np.int32),
        special_ids=special_ids,
        pairs=pd.Index(left << 32 | right),
        merged_ids=merged.astype(np.int32),
        birth_ranks=rank_by_id,
    )


def _byte_level_alphabet() -> list[str]:
    """Return each byte's character: visible Latin-1 maps to itself, the rest to U+0100 onwards."""
    remapped = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = "single_word", "lstrip", "rstrip"
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(name) for name in unsupported_model_options)
        or any(
            token.get(name)
            for token in spec["added_tokens"]
            for name in unsupported_token_options
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
