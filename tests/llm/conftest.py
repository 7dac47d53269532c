"""Tokenizer fixtures: the ``tokenizers`` reference implementation and our vocabulary tables."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from caselake.llm.vocabulary import DEFAULT_FILE, load_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="session")
def tokenizer(vocabulary):
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)))


@pytest.fixture(scope="session")
def library_ids(tokenizer):
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
