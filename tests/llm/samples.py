"""Small test corpora. All text is synthetic."""

import random

from tests.builders import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Syllables for three synthetic languages.
SYLLABLES = {
    "en": "th he in er an re on at nd st ing sh wh ly".split(),
    "de": "sch ein ung ch ge be ver keit ä ö ü ß tz pf".split(),
    "es": "ci ón ado que ñ ll rr os as mente ue ja ez í".split(),
}

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "_id _variant _row _key_hash row bytes piece start node bucket count kept removed spans "
    "language host path rule verdict shard score rank stratum n_words token_ids licenses a.b"
).split()


def generate_text(seed, n_words, language="en"):
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_documents_df(spark, texts):
    """Create a documents DataFrame from texts (with ids from 0) or from (id, text) pairs."""
    rows = [
        item if isinstance(item, tuple) else (i, item) for i, item in enumerate(texts)
    ]
    return make_df(spark, "doc_id long, text string", rows).repartition(3)


def add_conflicting_columns(df):
    """Add extra columns to ``df`` whose names collide with those the operators use."""
    extra_columns = [name for name in CONFLICTING_COLUMNS if name not in df.columns]
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in extra_columns))


def collect_by_id(df, key="doc_id"):
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def load_sample_texts(spark, data_dir):
    rows = (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    return dict(sorted(map(tuple, rows)))
