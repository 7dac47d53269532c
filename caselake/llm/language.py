"""Bayesian language identification from the text and its source metadata.

    posterior = P(text | language) * P(declared | language) * P(language | host) / normalizer

The text likelihood comes from a byte trigram model. The other factors are estimated over the whole
corpus, with each text contributing its normalized likelihoods as a soft vote. Priors are smoothed
hierarchically (host, domain, suffix, corpus), so a new host under ``.de`` starts with a German
prior. A text's own vote is excluded from its prior and its declared-language term (leave-one-out).
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    exists,
    exp,
    greatest,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    size,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from caselake.llm.arrays import to_list_array, iter_text_blocks
from caselake.llm.documents import document_key, text_bytes
from caselake.llm.web import declared_language, url_host, visible_text
from caselake.operators.joins import skew_join
from caselake.workspace import materialize

UNDETERMINED = "und"

_HASH_BITS = 16
_BACKGROUND_WEIGHT = 0.01
_DECLARED_LANGUAGE_ACCURACY = 0.9
_RESULT_COLUMNS = "language", "confidence", "text_language", "kept"
# Lowercase ASCII letters, map other ASCII bytes to spaces, and leave non-ASCII bytes unchanged.
_BYTE_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalpha() else 32 for b in range(256)
).lower()


@dataclass(frozen=True)
class TrigramModel:
    """Log-likelihood ratio of each hashed trigram per language, relative to random text."""

    languages: list[str]
    log_ratios: np.ndarray


def train_trigram_model(
    docs: DataFrame, label: str = "lang", max_languages: int = 256
) -> TrigramModel:
    """Train a model from the trigram counts of labelled texts. Unlabelled rows are skipped.

    The model uses 256 KB per language, regardless of corpus size. More than ``max_languages``
    distinct labels raise ``ValueError``. With no labels, every text is classified as undetermined.
    """
    labelled = docs.select(
        _language_code(col(label)).alias("code"), text_bytes().alias("bytes")
    )
    labelled = labelled.filter(~col("code").isin("", UNDETERMINED))
    codes = labelled.select("code").distinct().take(max_languages + 1)
    if len(codes) > max_languages:
        raise ValueError(f"{label} holds more than {max_languages} languages")
    languages = sorted(row.code for row in codes)

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(int)
        for batch in batches:
            lang_ids = np.searchsorted(languages, batch["code"].to_pylist())
            for lang_id in np.unique(lang_ids):
                for _, *block in iter_text_blocks(
                    batch["bytes"].filter(lang_ids == lang_id)
                ):
                    totals[lang_id] += np.bincount(
                        _hash_trigrams(*block)[0], minlength=2**_HASH_BITS
                    )
        for lang_id, counts in totals.items():
            nonzero = np.flatnonzero(counts)
            yield pa.record_batch(
                {"cell": (lang_id << _HASH_BITS) + nonzero, "n": counts[nonzero]}
            )

    sparse_counts = (
        labelled.mapInArrow(count_trigrams, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros((len(languages), 2**_HASH_BITS))
    counts.flat[sparse_counts[0].to_numpy()] = sparse_counts[1].to_numpy()
    ratios = counts / np.maximum(counts.mean(axis=1, keepdims=True), 2.0**-_HASH_BITS)
    smoothed = (1 - _BACKGROUND_WEIGHT) * ratios + _BACKGROUND_WEIGHT
    return TrigramModel(languages, np.log(smoothed).astype(np.float32))


def page_language_signals() -> list[Column]:
    """Extract ``text``, ``declared`` and ``host`` from a web page's ``html`` and ``url``."""
    return [
        visible_text("html").alias("text"),
        declared_language("html").alias("declared"),
        regexp_replace(url_host("url"), r"^.*@|\.?(:[0-9]*)?$", "").alias("host"),
    ]


def document_language_signals() -> list[Column]:
    """Select a document's ``text``, with ``lang`` as ``declared`` and ``source`` as ``host``."""
    return [col("text"), col("lang").alias("declared"), col("source").alias("host")]


def identify_languages(
    signals: DataFrame,
    model: TrigramModel,
    wanted: Sequence[str] | None = None,
    min_confidence: float = 0.5,
    smoothing: float = 10.0,
) -> DataFrame:
    """Predict each row's language from ``text``, ``declared`` and ``host``, and drop ``text``.

    Adds ``language``, ``confidence`` (its posterior), ``text_language`` (predicted from the text
    alone) and ``kept``, which is true if the text has letters and is in a ``wanted`` language (by
    default any known one) with at least ``min_confidence``. Text matching no language is ``"und"``.
    ``smoothing`` is the pseudo-count, in texts, that each prior gives to its parent level.

    Texts are not truncated. Null, empty or letterless text is undetermined, contributes no vote
    and is not kept. A null ``declared`` is ignored, and null hosts are grouped as one host. Ties
    are broken alphabetically. Duplicate rows are preserved and each one votes. Other columns pass
    through unless a result column overwrites them. Empty input returns no rows.
    """
    classes = [*model.languages, UNDETERMINED]
    passthrough_cols = [
        name
        for name in signals.columns
        if name.lower() not in ("text", *_RESULT_COLUMNS)
    ]
    scored = materialize(
        _score_texts(signals, model, passthrough_cols), "language-scores"
    )
    vote_sums = array(*(F.sum(col("vote")[idx]) for idx in range(len(classes))))
    corpus_votes = lit([total or 0.0 for total in scored.agg(vote_sums).first()[0]])

    by_host = _compute_host_priors(scored, vote_sums, corpus_votes, smoothing)
    by_declared = scored.groupBy("declared").agg(vote_sums.alias("declared_votes"))
    joined = skew_join(skew_join(scored, by_host, ["host"]), by_declared, ["declared"])

    def log_posterior(code: Column, idx: Column) -> Column:
        def leave_one_out(totals: Column) -> Column:
            return greatest(totals[idx] - col("vote")[idx], lit(0.0))

        prior = leave_one_out(col("host_votes")) + smoothing * col("domain_prior")[idx]
        declared_prior = (
            when(code == UNDETERMINED, 1 / len(classes))
            .when(code == col("declared"), _DECLARED_LANGUAGE_ACCURACY)
            .otherwise((1 - _DECLARED_LANGUAGE_ACCURACY) / len(classes))
        )
        declared_count = (
            leave_one_out(col("declared_votes")) + smoothing * declared_prior
        )
        declared_prob = when(
            col("declared") != "",
            declared_count / (leave_one_out(corpus_votes) + smoothing),
        )
        return col("scores")[idx] + log(prior) + log(declared_prob.otherwise(1.0))

    def argmax_language(scores_col: str) -> Column:
        position = array_position(scores_col, array_max(scores_col)).cast("int")
        return when(col("has_letters"), lit(classes)[position - 1]).otherwise(
            UNDETERMINED
        )

    posteriors = joined.withColumn("fused", transform(lit(classes), log_posterior))
    predictions = posteriors.withColumn("odds", _relative_odds("fused")).select(
        *(col("row")[name].alias(name) for name in passthrough_cols),
        argmax_language("fused").alias("language"),
        when(col("has_letters"), 1 / _sum_array("odds"))
        .otherwise(0.0)
        .alias("confidence"),
        argmax_language("scores").alias("text_language"),
    )
    allowed_languages = [
        code for code in model.languages if wanted is None or code in wanted
    ]
    is_confident = col("confidence") >= min_confidence
    return predictions.withColumn(
        "kept", col("language").isin(allowed_languages) & is_confident
    )


def filter_languages(
    docs: DataFrame, model: TrigramModel, **kwargs: object
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`identify_languages` keeps, with ``lang`` corrected.

    Only rejections and corrections are joined back, which usually avoids shuffling the text.
    """
    key_cols = [*document_key(), array("lang", "source").alias("_origin")]
    predictions = identify_languages(
        docs.select(*key_cols, *document_language_signals()), model, **kwargs
    )
    is_unchanged = col("kept") & col("language").eqNullSafe(col("declared"))
    outcome = (
        when(col("kept"), col("language")).otherwise(UNDETERMINED).alias("outcome")
    )
    join_keys = docs.select(*key_cols).columns
    changes = materialize(
        predictions.filter(~is_unchanged).select(*join_keys, outcome).distinct(),
        "languages",
    )
    joined = skew_join(
        docs.select(*key_cols, struct("*").alias("row")), changes, join_keys, "left"
    )
    corrected_row = (
        col("row").withField("lang", coalesce("outcome", "row.lang")).alias("row")
    )
    return (
        joined.filter(~col("outcome").eqNullSafe(UNDETERMINED))
        .select(corrected_row)
        .select("row.*")
    )


def _language_code(tag: Column) -> Column:
    """Extract the primary language subtag, e.g. ``pt`` from ``pt-BR``."""
    return regexp_extract(lower(coalesce(tag.cast("string"), lit(""))), r"[^\s_-]+", 0)


def _hash_trigrams(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the trigram centred on each letter byte and return the hashes as a ragged array."""
    normalized = np.frombuffer(
        data.tobytes().translate(_BYTE_NORMALIZATION_TABLE), np.uint8
    )
    padded = np.insert(normalized, offsets, 32).astype(np.uint32)
    trigrams = padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]
    letter_idx = np.flatnonzero(padded[1:-1] != 32)
    hashes = trigrams[letter_idx] * np.uint32(0x9E3779B1) >> (32 - _HASH_BITS)
    return hashes.astype(np.intp), np.searchsorted(
        letter_idx, offsets + np.arange(len(offsets))
    )


def _score_texts(
    signals: DataFrame, model: TrigramModel, passthrough_cols: list[str]
) -> DataFrame:
    """Compute log-likelihoods as ``scores`` (random-text baseline last) and their softmax as ``vote``."""

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for _, *block in iter_text_blocks(texts):
                trigrams, offsets = _hash_trigrams(*block)
                non_empty = np.flatnonzero(np.diff(offsets))
                sums = np.zeros((len(offsets) - 1, len(model.languages) + 1))
                for lang_id, log_ratios in enumerate(model.log_ratios):
                    sums[non_empty, lang_id] = np.add.reduceat(
                        log_ratios[trigrams], offsets[non_empty]
                    )
                # Each byte appears in three trigrams, so divide by 3 to avoid overcounting.
                yield to_list_array(
                    sums.ravel() / 3, np.arange(len(offsets)) * sums.shape[1]
                )

    scored = signals.select(
        struct("*").alias("row"),
        _language_code(col("declared")).alias("declared"),
        coalesce(col("host").cast("string"), lit("")).alias("host"),
        arrow_udf(score_batches, "array<double>")(text_bytes()).alias("scores"),
    )
    has_letters = exists("scores", lambda score: score != 0)
    with_odds = scored.withColumns(
        {"has_letters": has_letters, "vote": _relative_odds("scores")}
    )
    return with_odds.withColumns(
        {
            "row": struct(*(col("row")[name].alias(name) for name in passthrough_cols)),
            "vote": _scale_array(
                col("vote"), col("has_letters").cast("double") / _sum_array("vote")
            ),
        }
    )


def _compute_host_priors(
    scored: DataFrame, vote_sums: Column, corpus_votes: Column, smoothing: float
) -> DataFrame:
    """Return each host's vote totals and a prior estimated from other hosts in its domain and suffix."""
    hosts = scored.groupBy("host").agg(vote_sums.alias("vote"))
    hosts = hosts.withColumns(
        {
            "domain": substring_index("host", ".", -2),
            "suffix": substring_index("host", ".", -1),
        }
    )
    host_stats = hosts.withColumnRenamed("vote", "host_votes")
    for level in ("domain", "suffix"):
        host_stats = skew_join(
            host_stats,
            hosts.groupBy(level).agg(vote_sums.alias(f"{level}_votes")),
            [level],
        )

    host_stats = host_stats.withColumn(
        "mass", transform(corpus_votes, lambda total: total + 1)
    )
    for parent_col, child_col in (
        ("suffix_votes", "domain_votes"),
        ("domain_votes", "host_votes"),
    ):
        sibling_votes = zip_with(
            parent_col, child_col, lambda a, b: greatest(a - b, lit(0.0))
        )
        pseudo_counts = _scale_array(col("mass"), smoothing / _sum_array("mass"))
        host_stats = host_stats.withColumn(
            "mass", zip_with(sibling_votes, pseudo_counts, lambda a, b: a + b)
        )
    prior = _scale_array(col("mass"), 1 / _sum_array("mass"))
    return host_stats.select("host", "host_votes", prior.alias("domain_prior"))


def _relative_odds(scores_col: str) -> Column:
    """Convert log scores to odds relative to the highest score."""
    max_scores = array_repeat(array_max(scores_col), size(scores_col))
    return zip_with(
        scores_col, max_scores, lambda score, max_score: exp(score - max_score)
    )


def _scale_array(values: Column, factor: Column) -> Column:
    return zip_with(values, array_repeat(factor, size(values)), lambda a, b: a * b)


def _sum_array(values: str) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
