"""Pipeline from raw documents to packed training sequences, built on ``caselake.llm`` operators.

Each stage takes ``(spark, docs, sf_dir)``. All but the last return ``COLUMNS`` and drop any other
columns. Stage docstrings describe edge-case handling, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from caselake.llm.documents import releasing_shuffles
from caselake.llm.jobs import read
from caselake.llm.language import filter_languages, train_trigram_model
from caselake.llm.near_duplicates import drop_near_duplicates
from caselake.llm.packing import pack_documents
from caselake.llm.pii import redact, train_span_model
from caselake.llm.pii_examples import generate_synthetic_examples
from caselake.llm.repeats import remove_duplicate_substrings
from caselake.llm.vocabulary import load_vocabulary
from caselake.workspace import interim_tables, materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents in one of the corpus's languages, and correct a wrong or null ``lang``.

    Texts that are null, empty, contain no letters or match no labelled language are dropped.
    """
    return filter_languages(docs.select(COLUMNS), train_trigram_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates (80% five-word shingle similarity), keeping each group's lowest id.

    Duplicate rows are reduced to one. Texts without words never match and are always kept.
    """
    return drop_near_duplicates(docs.select(COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of 100 bytes or more, keeping the first occurrence.

    All rows are kept, even if their text becomes empty. Null text stays null.
    """
    return _replace_text(remove_duplicate_substrings(docs.select(COLUMNS)), "kept_text")


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with placeholders such as ``[EMAIL]`` and ``[PHONE]``.

    All rows are kept, and null text stays null.
    """
    model = train_span_model(generate_synthetic_examples(docs))
    return _replace_text(redact(docs.select(COLUMNS), model), "redacted")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack into 256, 512 and 1024-token sequences: one row per chunk, with its ids.

    Null or empty text yields only the separator token, and duplicate rows are packed once.
    """
    chunks = pack_documents(docs, load_vocabulary())
    return chunks.withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table in ``sf_dir``.

    Each result is checkpointed as Parquet in the shared scratch directory and read back by the
    next stage, so losing an executor only recomputes its partitions of a single stage.
    """
    docs = read(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with releasing_shuffles(spark), interim_tables(spark) as checkpoint:
        for stage in upstream_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), "sequences")


def _replace_text(docs: DataFrame, column: str) -> DataFrame:
    updated = docs.withColumns(
        {"text": col(column), "n_chars": length(column).cast("long")}
    )
    return updated.select(COLUMNS)
