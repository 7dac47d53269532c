"""Text quality metrics, computed with native column expressions that need no shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from caselake.functions.expressions import let_bind

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_NGRAM_SIZE = 3


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of counts for a non-null text. Words are split on ASCII whitespace.

    - ``n_words`` and ``word_chars``: the words, and the code points they contain;
    - ``n_symbols`` (``#*$%&|<>``), ``n_capitals`` and ``n_non_letters``: subsets of ``word_chars``;
    - ``n_lines`` and ``n_dup_lines``: the non-blank lines, and those that duplicate an earlier one;
    - ``n_repeat_words``: the words covered by a trigram that occurs more than once.
    """

    def count_chars(pattern: str) -> Column:
        return length(array_join(regexp_extract_all(text, lit(f"{pattern}+"), 0), ""))

    def build_metrics(words: Column, lines: Column) -> Column:
        fields = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": count_chars("[#*$%&|<>]"),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_non_letters": count_chars(rf"[^\p{{L}}\p{{M}}{_WHITESPACE_CHARS}]"),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > _NGRAM_SIZE, _count_repeated_words(words)
            ).otherwise(0),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    all_words = regexp_extract_all(text, lit(f"[^{_WHITESPACE_CHARS}]+"), 0)
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )
    return let_bind(
        all_words,
        lambda words: let_bind(
            non_blank_lines, lambda lines: build_metrics(words, lines)
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram.

    Candidates are found by sorting integers that pack each n-gram's hash and position. Only the
    candidates are compared as text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_NGRAM_SIZE)]

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        )

    starts = sequence(lit(0), size(words) - _NGRAM_SIZE)
    packed_hashes = transform(
        starts, lambda start: shiftleft(xxhash64(*get_ngram(start)), 31) + start
    )
    candidates = _filter_duplicates_by_key(
        packed_hashes, lambda packed: shiftright(packed, 31)
    )
    duplicates = _filter_duplicates_by_key(
        transform(candidates, unpack_ngram), lambda ngram: ngram["text"]
    )
    word_positions = transform(
        duplicates, lambda x: sequence(x["start"], x["start"] + _NGRAM_SIZE - 1)
    )
    return size(array_distinct(flatten(word_positions)))


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the values whose ``key`` is not unique. The values must sort by ``key`` first."""

    def keep_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, index: Column) -> Column:
            prev_key, next_key = (
                key(get(sorted_values, index + offset)) for offset in (-1, 1)
            )
            return (key(value) == prev_key) | (key(value) == next_key)

        return F.filter(sorted_values, is_duplicate)

    return let_bind(sort_array(values), keep_duplicates)
