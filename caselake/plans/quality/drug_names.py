"""Spelling variant audit and catalogue matching for free-text medication names."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    get,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    struct,
    transform,
    upper,
    when,
)

from caselake.domain import TARGET_PRODUCTS
from caselake.functions.cleaning import product_name, words
from caselake.functions.report import PRODUCT_PATH
from caselake.operators.joins import skew_join, union_all
from caselake.sources.corpus import read_corpus
from caselake.sources.documents import parse_reports, read_raw
from caselake.sources.tables import read_table
from caselake.workspace import materialize

_MATCH_METHODS = ("brand", "generic", "near")
_MIN_FUZZY_WORD_LENGTH = 5


def find_target_spellings(
    raw: DataFrame, products: Sequence[str] = TARGET_PRODUCTS
) -> DataFrame:
    """Return one row per product and distinct name that contains it, ignoring ASCII case."""
    text = col("product_text")
    target_matches = [
        when(text.rlike(f"(?i){re.escape(name)}"), name) for name in products
    ]
    mentions = (
        parse_reports(raw, "safetyreportid", PRODUCT_PATH)
        .select("safetyreportid", explode(PRODUCT_PATH).alias("product_text"))
        .withColumn("target", explode(array(*target_matches)))
        .filter(col("target").isNotNull())
    )
    spellings = mentions.groupBy("target", "product_text").agg(
        count("*").alias("entries"), count_distinct("safetyreportid").alias("reports")
    )
    return spellings.withColumn("accepted", product_name(text) == col("target"))


def match_to_catalog(corpus: DataFrame, catalog: DataFrame) -> DataFrame:
    """Match each distinct name in the corpus to the catalogue. All three methods use equi-joins."""
    names = corpus.select(explode(PRODUCT_PATH).alias("product_text")).dropna()
    name_counts = names.groupBy("product_text").agg(count("*").alias("entries"))
    tokenized = materialize(
        name_counts.withColumn("words", words(col("product_text"))), "names"
    )

    brands, generics = (
        _deduplicate_by_name(catalog, column)
        for column in ("brand_name", "generic_name")
    )
    tokens = tokenized.select(
        "product_text", explode(array_distinct("words")).alias("name")
    )
    matches = (
        skew_join(tokens, brands, ["name"]),
        skew_join(tokens, generics, ["name"]),
        _find_fuzzy_matches(tokenized, brands),
    )
    ranked_matches = union_all(
        [df.withColumn("rank", lit(rank)) for rank, df in enumerate(matches)]
    )
    per_method = ranked_matches.groupBy("product_text", "rank").agg(
        F.min("lowest").alias("lowest"),
        F.sum("candidates").cast("int").alias("candidates"),
    )
    best_matches = per_method.groupBy("product_text").agg(
        F.min(struct("rank", "lowest", "candidates")).alias("best")
    )
    return tokenized.join(best_matches, "product_text", "left").select(
        "product_text",
        "entries",
        coalesce(get(lit(list(_MATCH_METHODS)), "best.rank"), lit("none")).alias(
            "method"
        ),
        "best.lowest.*",
        coalesce("best.candidates", lit(0)).alias("candidates"),
    )


def _deduplicate_by_name(catalog: DataFrame, column: str) -> DataFrame:
    """Return one row per upper-cased name, avoiding join fan-out when products share a name."""
    return catalog.groupBy(upper(column).alias("name")).agg(
        F.min(struct("product_id", "brand_name")).alias("lowest"),
        count("*").alias("candidates"),
    )


def _find_fuzzy_matches(tokenized: DataFrame, brands: DataFrame) -> DataFrame:
    """Find brands at edit distance 1 from each name's first word.

    Deletion variants are the join key: words one edit apart become equal after deleting at most
    one character from each.
    """
    max_brand_length = brands.agg(F.max(length("name"))).scalar()
    first_words = tokenized.select(
        "product_text", get("words", 0).alias("word")
    ).filter(length("word").between(_MIN_FUZZY_WORD_LENGTH, max_brand_length + 1))
    candidates = skew_join(
        first_words.withColumn("stem", explode(_deletion_variants(col("word")))),
        brands.withColumn("stem", explode(_deletion_variants(col("name")))),
        ["stem"],
    )
    matches = candidates.filter(levenshtein("word", "name", threshold=1) == 1)
    return matches.select("product_text", *brands.columns).distinct()


def _deletion_variants(word: Column) -> Column:
    """Return the word and all of its single-character deletions."""
    positions = sequence(lit(1), length(word) + 1)
    return array_distinct(
        transform(positions, lambda pos: overlay(word, lit(""), pos, 1))
    )


def drug_name_variants(
    spark: SparkSession, data_dir: str, products: Sequence[str] = TARGET_PRODUCTS
) -> DataFrame:
    """List all spellings of the target products and whether name cleaning accepts each.

    Entries with a spelling that is not ``accepted`` are excluded from the warehouse.
    """
    return find_target_spellings(read_raw(spark, data_dir), products)


def resolve_drug_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every free-text medication name in the corpus to a catalogue product.

    Methods in priority order: ``brand`` (a word matches a brand), ``generic`` (a word matches an
    ingredient) and ``near`` (a first word of five or more characters is one edit from a brand).
    Ties between ``candidates`` are broken by the lowest product id.
    """
    catalog = read_table(spark, data_dir, "product_catalog")
    return match_to_catalog(read_corpus(spark, data_dir), catalog)
