"""Latent Dirichlet allocation for large corpora of short documents (Hoffman, Blei and Bach, 2010).

This is online variational Bayes with the full corpus in every pass. Spark deduplicates and counts
the documents, distributes them across tasks and sums their sufficient statistics per word. Each
task vectorizes over thousands of documents: with only a few words each, per-document overhead
would otherwise dominate.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, sort_array
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from caselake.workspace import materialize

_LEARNING_OFFSET = 1.0
_LEARNING_DECAY = 0.51
# A document has converged once the mean absolute change in its topic counts is at most this.
_TOLERANCE = 1e-3
# Chunk limits keep a task's arrays in the CPU cache. They affect performance, not results.
_DOCUMENTS_PER_CHUNK = 2500
_WORDS_PER_CHUNK = 2**15
_EPSILON = 1e-100
# Sentinel word id for the row that holds the sufficient statistics of the topic proportions.
_TOPIC_MIX_ROW_ID = -1


@dataclass(frozen=True)
class TopicModel:
    """An LDA model: word-by-topic ``weights`` and the Dirichlet ``prior`` on topic proportions."""

    vocabulary: pa.Array
    weights: np.ndarray
    prior: np.ndarray

    def with_mixes(self, documents: DataFrame, words_col: str) -> DataFrame:
        """Add ``mix``, the topic proportions of each document.

        ``words_col`` must hold non-empty sets of words from the vocabulary.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)

        def add_mixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model = broadcast_model.value
            for batch in batches:
                mixes = np.empty((batch.num_rows, len(model.prior)))
                for rows, _, word_probs in model._chunks(batch[words_col]):
                    counts = _infer_topic_counts(word_probs, model.prior)
                    mixes[rows] = (counts / counts.sum(axis=0)).T
                yield batch.append_column("mix", _to_list_array(mixes))

        schema = StructType(
            [*documents.schema, StructField("mix", ArrayType(DoubleType()))]
        )
        return _repartition_by_length(documents, words_col).mapInArrow(
            add_mixes, schema
        )

    @cached_property
    def _chances(self) -> np.ndarray:
        """Geometric mean probability of each word by topic, plus a last zero row for padding."""
        word_probs = _exp_digamma(self.weights) / _exp_digamma(self.weights.sum(axis=0))
        return np.pad(word_probs, ((0, 1), (0, 0)))

    def _chunks(
        self, documents: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield row indices, padded word ids and word probabilities, in chunks bucketed by length.

        Word ids have shape (position, document) and probabilities (position, topic, document).
        """
        word_ids = pc.index_in(documents.flatten(), self.vocabulary).to_numpy()
        lengths = pc.list_value_length(documents).to_numpy()
        offsets = np.cumsum(lengths) - lengths
        widths = 2 ** np.ceil(np.log2(lengths)).astype(int)
        for width in np.unique(widths):
            bucket = np.flatnonzero(widths == width)
            chunk_size = np.clip(_WORDS_PER_CHUNK // width, 1, _DOCUMENTS_PER_CHUNK)
            for rows in np.split(bucket, range(chunk_size, len(bucket), chunk_size)):
                positions = np.arange(lengths[rows].max())[:, None]
                chunk_ids = word_ids.take(offsets[rows] + positions, mode="clip")
                padded_ids = np.where(
                    positions < lengths[rows], chunk_ids, len(self.vocabulary)
                )
                yield rows, padded_ids, self._chances[padded_ids].transpose(
                    0, 2, 1
                ).copy()


def fit_topics(
    documents: DataFrame,
    words_col: str,
    vocabulary: Sequence[str],
    num_topics: int,
    passes: int,
    seed: int,
) -> TopicModel:
    """Fit ``num_topics`` topics and their prior.

    ``words_col`` must hold non-empty sets of words from ``vocabulary``. The model depends on the
    ``seed``, but not on how the documents are partitioned.
    """
    if num_topics < 2 or passes < 0:
        raise ValueError(
            "there must be at least two topics, and passes must not be negative"
        )
    distinct_docs = documents.groupBy(sort_array(words_col).alias("words")).count()
    distinct_docs = materialize(
        _repartition_by_length(distinct_docs, "words"), "documents"
    )
    (num_docs,) = distinct_docs.agg(F.sum("count")).first()
    initial_weights = _initialize_weights(
        documents.sparkSession, len(vocabulary), num_topics, seed
    )
    model = TopicModel(
        pa.array(vocabulary, pa.string()),
        initial_weights,
        np.full(num_topics, 1 / num_topics),
    )
    for iteration in range(1, passes + 1):
        log_proportions, word_counts = _compute_sufficient_stats(distinct_docs, model)
        step_size = (_LEARNING_OFFSET + iteration) ** -_LEARNING_DECAY
        weights = (1 - step_size) * model.weights + step_size * (
            word_counts + 1 / num_topics
        )
        prior = model.prior + step_size * _update_prior(
            model.prior, log_proportions / num_docs
        )
        model = replace(
            model, weights=weights, prior=prior if prior.min() > 0 else model.prior
        )
    return model


def _initialize_weights(
    spark: SparkSession, vocab_size: int, num_topics: int, seed: int
) -> np.ndarray:
    """Return MLlib's initial weights, so that a seed gives the same initialization in both."""
    dummy_df = spark.createDataFrame(
        [(Vectors.sparse(vocab_size, [], []),)], ["features"]
    )
    return (
        LDA(k=num_topics, seed=seed, maxIter=0)
        .fit(dummy_df)
        .topicsMatrix()
        .toArray()
        .copy()
    )


def _repartition_by_length(documents: DataFrame, words_col: str) -> DataFrame:
    """Repartition evenly across cores and sort by length, so batches hold similar lengths."""
    num_partitions = documents.sparkSession.sparkContext.defaultParallelism
    return documents.repartition(num_partitions).sortWithinPartitions(size(words_col))


def _compute_sufficient_stats(
    distinct_docs: DataFrame, current_model: TopicModel
) -> tuple[np.ndarray, np.ndarray]:
    """Sum the expected log topic proportions and word-by-topic counts over all documents."""
    broadcast_model = distinct_docs.sparkSession.sparkContext.broadcast(current_model)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        model = broadcast_model.value
        log_proportions = np.zeros_like(model.prior)
        word_counts = np.zeros(model._chances.shape[::-1])
        for batch in batches:
            doc_counts = batch["count"].to_numpy()
            for rows, word_ids, word_probs in model._chunks(batch["words"]):
                counts = _infer_topic_counts(word_probs, model.prior)
                doc_log_proportions = _digamma(counts) - _digamma(counts.sum(axis=0))
                log_proportions += (doc_log_proportions * doc_counts[rows]).sum(axis=1)
                assignments = word_probs * np.exp(doc_log_proportions)
                assignments *= doc_counts[rows] / (
                    assignments.sum(axis=1, keepdims=True) + _EPSILON
                )
                for topic, topic_word_counts in enumerate(word_counts):
                    np.add.at(
                        topic_word_counts,
                        word_ids.ravel(),
                        assignments[:, topic].ravel(),
                    )
        seen_ids = np.flatnonzero(word_counts.any(axis=0))
        sums = _to_list_array(np.vstack([log_proportions, word_counts.T[seen_ids]]))
        yield pa.record_batch(
            [pa.array(np.append(_TOPIC_MIX_ROW_ID, seen_ids)), sums], ["word", "sums"]
        )

    num_topics = len(current_model.prior)
    partial_sums = distinct_docs.mapInArrow(
        aggregate_partition, "word bigint, sums array<double>"
    )
    totals = partial_sums.groupBy("word").agg(
        *(F.sum(col("sums")[n]) for n in range(num_topics))
    )
    word_ids, *columns = (column.to_numpy() for column in totals.toArrow().columns)
    broadcast_model.destroy()
    stats = np.zeros((len(current_model.vocabulary) + 1, num_topics))
    stats[word_ids] = np.column_stack(columns)
    return stats[_TOPIC_MIX_ROW_ID], stats[:_TOPIC_MIX_ROW_ID]


def _infer_topic_counts(word_probs: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Return the prior plus the expected word count, with shape (topic, document).

    Convergence is checked per document, so its result is independent of the rest of the chunk.
    """
    counts = np.ones(word_probs.shape[1:])
    final_counts, rows = np.empty_like(counts), np.arange(counts.shape[1])
    active = np.ones(len(rows), bool)
    while len(rows):
        topic_weights = _exp_digamma(counts)
        inv_norm = 1 / (np.einsum("ptd,td->pd", word_probs, topic_weights) + _EPSILON)
        previous, counts = (
            counts,
            topic_weights * np.einsum("ptd,pd->td", word_probs, inv_norm)
            + prior[:, None],
        )
        converged = active & ~(
            np.abs(counts - previous).sum(axis=0) > _TOLERANCE * len(prior)
        )
        if converged.any():
            final_counts[:, rows[converged]] = counts[:, converged]
            active ^= converged
            # Compacting copies the arrays, so it only pays off when many documents can be dropped.
            if np.count_nonzero(active) < 0.75 * len(rows):
                word_probs, counts, rows, active = (
                    array.compress(active, axis=-1)
                    for array in (word_probs, counts, rows, active)
                )
    return final_counts


def _update_prior(prior: np.ndarray, mean_log_proportions: np.ndarray) -> np.ndarray:
    """Return the Newton step towards the maximum-likelihood Dirichlet prior (Minka, 2000)."""
    gradient = _digamma(prior.sum()) - _digamma(prior) + mean_log_proportions
    hessian_diag = -_trigamma(prior)
    correction = (gradient / hessian_diag).sum() / (
        1 / _trigamma(prior.sum()) + (1 / hessian_diag).sum()
    )
    return (correction - gradient) / hessian_diag


def _digamma_parts(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return ``exp(digamma(x + 4))`` and ``digamma(x) - digamma(x + 4)``.

    The first is a series approximation, accurate to six digits.
    """
    midpoint, product = x + 3.5, x * (x + 3)
    inv_square = 1 / (midpoint * midpoint)
    series = 1 + inv_square * (
        1 / 24 + inv_square * (inv_square * (10313 / 2903040) - 37 / 5760)
    )
    return midpoint * series, (-4 * x - 6) * (product + 1) / (product * (product + 2))


def _digamma(x: np.ndarray) -> np.ndarray:
    exp_shifted, correction = _digamma_parts(x)
    return np.log(exp_shifted) + correction


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    exp_shifted, correction = _digamma_parts(x)
    return exp_shifted * np.exp(correction)


def _trigamma(x: np.ndarray) -> np.ndarray:
    y = x + 6
    series = 1 / y + 1 / (2 * y**2) + 1 / (6 * y**3) - 1 / (30 * y**5) + 1 / (42 * y**7)
    return series + sum(1 / (x + n) ** 2 for n in range(6))


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
