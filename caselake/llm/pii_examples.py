"""Training examples for the span classifier, including synthetic ones for unlabelled corpora.

Synthetic PII and similar-looking hard negatives are inserted into filler text sampled from the
corpus. All synthetic values are randomly generated, not taken from real people.
"""

import random
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import left, lit, xxhash64

from caselake.llm.documents import text_or_empty
from caselake.llm.pii_spans import (
    CONTEXT_KEYWORDS,
    KEY_PREFIXES,
    KINDS,
    Span,
    iban_remainder,
    passes_luhn,
)

Example = tuple[str, Sequence[Span]]

# In the templates below, each placeholder expands to one random character, and * to a word.
_ALPHABETS = {
    "#": string.digits,
    "%": "23456789",
    "~": "0123456789abcdef",
    "^": string.ascii_uppercase + string.digits,
    "?": string.ascii_letters + string.digits,
}
# Formats that are PII regardless of context.
_UNAMBIGUOUS_FORMATS = {
    "email": ["*.*@*.com", "*##@*.*.org", "* [at] * [dot] net", "*.*(at)*.de"],
    "ip": [
        "%#.1##.%.1##",
        "1##.%#.%#.%",
        "2##.1##.1##.%#",
        "2001:db8::~~:~~~~",
        "~~~~:" * 7 + "~",
    ],
    "card": [
        "4" + "#" * 15,
        "5### #### #### ####",
        "4###-####-####-####",
        "37## ###### #####",
    ],
    "phone": [
        *("+1 (%##) %##-####", "(%##) %##-####", "%##-%##-####", "%##.%##.####"),
        *(
            "+%# ## #### ####",
            "+%##########",
            "0% ## ## ## ##",
            "0%# #### ####",
            "0%##/#######",
        ),
    ],
    "national_id": ["%##-##-####", "1##-##-####", "0##-##-####"],
    "iban": [
        "DE00" + "#" * 18,
        "DE00" + " ####" * 4 + " ##",
        "GB00 ^^^^" + " ####" * 3 + " ##",
    ],
    "secret": ["AKIA" + "^" * 16] * 3
    + [prefix + "?" * 32 for prefix in KEY_PREFIXES[2:]],
}
# Formats that are PII only when preceded by a context keyword.
_CONTEXT_DEPENDENT_FORMATS = {
    "phone": ["%#########", "%##-####", "%## ### ###"],
    "national_id": ["%########", "%## ## ####"],
    "secret": ["~" * 18, "~" * 32, "~" * 40, "?" * 8, "?" * 12, "?" * 24, "*##!"],
}
_NON_PII_FORMATS = [
    *(
        "20##-0%-1#",
        "1#.0%.19##",
        "0%/1#/20##",
        "20##-0%-1# 1#:2#:3#",
        "19## 19## 20## 20##",
    ),
    *(
        "%.#.##",
        "1#.0.%####.%##",
        "3##.4##.%#.%",
        "%## ### ###.##",
        "%.###.###",
        "%.########",
    ),
    *(
        "978-%-###-#####-#",
        "19##-20##",
        "%# %# %# %# %# %# %#",
        "1" + "#" * 12,
        "%" + "#" * 15,
    ),
    *(
        "~~~~~~~~-~~~~-4~~~-~~~~-~~~~~~~~~~~~",
        "https://*.org/*/*-*-####",
        "*_*_*_*_20##",
    ),
    *("*: **", "*=**", '* = "**"', "*: %#####", "* key: *"),
]


def generate_synthetic_examples(
    docs: DataFrame, n_examples: int = 3000, max_snippets: int = 500, seed: int = 0
) -> list[Example]:
    """Generate ``n_examples`` labelled texts, with filler from at most ``max_snippets`` documents.

    Both limits apply only to training; the model is then applied to every text in full.
    """
    sampled_rows = _sample_distinct_rows(
        docs.select(left(text_or_empty(), lit(200)).alias("snippet")), max_snippets
    )
    words = [
        word for row in sampled_rows for word in row.snippet.split() if word.isalpha()
    ]
    words += "some plain words stand in where the corpus offers nothing better".split()
    rng = random.Random(seed)
    return [_generate_example(rng, words) for _ in range(n_examples)]


def sample_labelled_examples(
    labelled_df: DataFrame, max_examples: int = 5000
) -> list[Example]:
    """Deterministically sample up to ``max_examples`` rows of ``text`` and labelled ``spans``."""
    sampled_rows = _sample_distinct_rows(
        labelled_df.select(text_or_empty().alias("text"), "spans"), max_examples
    )
    return [
        (row.text, [Span(span.kind, span.start, span.end) for span in row.spans or []])
        for row in sampled_rows
    ]


def _sample_distinct_rows(df: DataFrame, size: int) -> list[Row]:
    """Collect up to ``size`` distinct rows. A hash prefilter stops each task sending that many."""
    row_hash = xxhash64(*df.columns)
    prefiltered = df.filter(row_hash % (df.count() // (4 * size) + 1) == 0)
    return prefiltered.distinct().orderBy(row_hash).limit(size).collect()


def _generate_example(rng: random.Random, words: list[str]) -> Example:
    text, spans = "", []
    for _ in range(2):
        text += "".join(f"{word} " for word in rng.choices(words, k=rng.randint(0, 6)))
        kind, prefix, template = _sample_format(rng)
        value = _render_format(template, rng, words)
        if kind == "card":
            value = next(
                filter(passes_luhn, (value[:-1] + digit for digit in string.digits))
            )
        elif kind == "iban":
            value = f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
        if kind:
            spans.append(Span(kind, len(text + prefix), len(text + prefix + value)))
        text += (
            prefix
            + value
            + '"' * prefix.endswith('"')
            + rng.choice([" ", " ", ". ", ",\n"])
        )
    return text + rng.choice(words), spans


def _sample_format(rng: random.Random) -> tuple[str | None, str, str]:
    """Sample a kind (None for non-PII), a context prefix and a format template."""

    def sample_prefix(kind: str | None, probability: float) -> str:
        prefix = rng.choice(CONTEXT_KEYWORDS[kind]) + rng.choice(
            [" ", ": ", "=", ' = "', " is "]
        )
        return prefix if rng.random() < probability else ""

    draw, kind = rng.random(), rng.choice(KINDS)
    if draw < 0.4:
        return kind, sample_prefix(kind, 0.3), rng.choice(_UNAMBIGUOUS_FORMATS[kind])
    if draw < 0.7:
        return None, sample_prefix(None, 0.3), rng.choice(_NON_PII_FORMATS)
    kind = rng.choice(list(_CONTEXT_DEPENDENT_FORMATS))
    template = rng.choice(_CONTEXT_DEPENDENT_FORMATS[kind])
    return (
        (kind, sample_prefix(kind, 1), template)
        if draw < 0.87
        else (None, sample_prefix(None, 0.6), template)
    )


def _render_format(template: str, rng: random.Random, words: list[str]) -> str:
    return "".join(
        rng.choice(words if char == "*" else _ALPHABETS.get(char, char))
        for char in template
    )
