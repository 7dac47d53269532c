"""Jobs that run each operator on its full input table in a data directory, with production settings.

Jobs return compact records that are easy to compare, with digests in place of large outputs. Call
the operators directly to get the full texts, ids and spans.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    inline_outer,
    length,
    sha2,
    size,
    transform,
)

from caselake.llm import bpe, language, neighbours, quality
from caselake.llm.documents import text_bytes
from caselake.llm.licenses import scan_licenses
from caselake.llm.near_duplicates import group_near_duplicates
from caselake.llm.packing import pack_documents
from caselake.llm.pii import redact, train_span_model
from caselake.llm.pii_examples import generate_synthetic_examples
from caselake.llm.repeats import remove_duplicate_substrings
from caselake.llm.urls import apply_url_rules
from caselake.llm.vocabulary import load_vocabulary
from caselake.llm.web import opts_out

__all__ = [
    "repeated_passages",
    "token_round_trip",
    "embedding_neighbours",
    "text_languages",
    "packed_pieces",
    "quality_verdicts",
    "license_matches",
    "url_verdicts",
    "personal_data",
    "near_duplicate_groups",
]

# Default URL filtering rules, as (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the Parquet file or directory ``<table>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def repeated_passages(
    spark: SparkSession, data_dir: str, min_length: int = 100
) -> DataFrame:
    """Return substring deduplication counts and a digest of the remaining text per document."""
    n_bytes = length(text_bytes()).cast("long")
    return remove_duplicate_substrings(
        read(spark, data_dir, "documents"), min_length
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read(spark, data_dir, "documents")
    return bpe.encode(docs, load_vocabulary(tokenizer), round_trip=True).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_neighbours(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    relaxation: float = 1.5,
    query_step: int = 50,
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each embedding whose id is a multiple of ``query_step``."""
    vectors = read(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % query_step == 0)
    return neighbours.nearest_neighbours(
        neighbours.build_index(vectors), queries, k, relaxation
    )


def text_languages(
    spark: SparkSession, data_dir: str, wanted: Sequence[str] | None = None
) -> DataFrame:
    """Identify the language of each document and web page; rows have a ``doc_id`` or a ``page_id``."""
    docs = read(spark, data_dir, "documents")
    pages = read(spark, data_dir, "pages")
    signals = docs.select("doc_id", *language.document_language_signals()).unionByName(
        pages.select("page_id", *language.page_language_signals()),
        allowMissingColumns=True,
    )
    predictions = language.identify_languages(
        signals, language.train_trigram_model(docs), wanted
    )
    return predictions.select(
        "doc_id",
        "page_id",
        "host",
        "declared",
        "text_language",
        "language",
        "confidence",
        "kept",
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    tiers: Sequence[int] = (256, 512, 1024),
    tokenizer: str | None = None,
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    docs = read(spark, data_dir, "documents")
    return pack_documents(docs, load_vocabulary(tokenizer), tiers).select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "context_size",
        "step_id",
    )


def quality_verdicts(
    spark: SparkSession,
    data_dir: str,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Return each document's quality metrics and verdict, using cutoffs calibrated on ``labels``."""
    metrics = quality.compute_quality_metrics(
        read(spark, data_dir, "documents"), stratum
    )
    labels = read(spark, data_dir, "labels")
    cutoffs = quality.calibrate_cutoffs(
        metrics, labels, max_false_rejection, confidence
    )
    return quality.apply_quality_rules(metrics, cutoffs).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", array_join("failed_rules", ",").alias("failed_rules")),
    )


def license_matches(
    spark: SparkSession, data_dir: str, min_coverage: float = 0.7
) -> DataFrame:
    """Return each license match with its span, or a row of nulls for a document with no match."""
    scanned = scan_licenses(
        read(spark, data_dir, "documents"), min_coverage=min_coverage
    )
    return scanned.select("doc_id", inline_outer("licenses"))


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: Sequence[Sequence[str]] = URL_RULES
) -> DataFrame:
    """Allow or block each page by ``rules``, falling back to whether its URL ever opted out."""
    pages = read(spark, data_dir, "pages")
    rules_df = spark.createDataFrame(
        list(rules), "host string, path string, verdict string"
    )
    verdicts = apply_url_rules(
        pages.select("page_id", "url"), rules_df, pages.filter(opts_out("html"))
    )
    return verdicts.drop("url")


def personal_data(
    spark: SparkSession, data_dir: str, min_precision: float = 0.97
) -> DataFrame:
    """Return the PII spans in each document, with counts of the rule-based matches by kind."""

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(parts, ",")

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read(spark, data_dir, "documents")
    base_spans = F.filter("spans", lambda span: span["base"])
    return redact(
        docs, train_span_model(generate_synthetic_examples(docs), min_precision)
    ).select(
        "doc_id",
        *map(count_base_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, min_percent: int = 85
) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept after deduplication."""
    groups = group_near_duplicates(read(spark, data_dir, "documents"), min_percent)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")
