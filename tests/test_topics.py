"""Validate the topic model against MLlib's LDA and its own update equations on synthetic data."""

import math
import random

import numpy as np
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel

from caselake.operators.topics import fit_topics
from tests.builders import make_df

TOPIC_WORDS = [[f"{topic}{n}" for n in range(8)] for topic in "ab"]
VOCABULARY = [word for topic in TOPIC_WORDS for word in topic]


@pytest.fixture
def documents(spark):
    rng = random.Random(3)
    word_lists = [
        rng.sample(TOPIC_WORDS[i % 3 == 0], rng.randint(1, 7)) for i in range(3000)
    ]
    return make_df(spark, "words array<string>", [(words,) for words in word_lists])


def test_iteration_counts_each_word_once_including_duplicate_documents(spark):
    word_lists = [["a0", "a1"]] * 500 + [["a1", "a0", "b0"], ["b1"]]
    documents_df = make_df(
        spark, "words array<string>", [(words,) for words in word_lists]
    )
    initial_weights, updated_weights = (
        fit_topics(
            documents_df, "words", ["a0", "a1", "b0", "b1"], 2, iterations, 0
        ).weights.sum(axis=1)
        for iterations in (0, 1)
    )
    assert initial_weights + (
        updated_weights - initial_weights
    ) / 2**-0.51 - 1 == pytest.approx([501, 501, 1, 1])


def test_topics_are_independent_of_partitioning(documents):
    model_a, model_b = (
        fit_topics(documents.repartition(n), "words", VOCABULARY, 2, 3, 0)
        for n in (1, 5)
    )
    assert model_a.weights == pytest.approx(
        model_b.weights
    ) and model_a.prior == pytest.approx(model_b.prior)


def test_topics_match_mllib_and_mixtures_converge(documents):
    def normalize_and_sort_topics(weights):
        return (weights / weights.sum(axis=0))[:, weights[0].argsort()]

    vectorizer = CountVectorizerModel.from_vocabulary(VOCABULARY, "words", "features")
    lda = LDA(k=2, seed=0, maxIter=12, subsamplingRate=1.0, learningOffset=1.0)
    mllib_model = lda.fit(vectorizer.transform(documents))
    model = fit_topics(documents, "words", VOCABULARY, 2, 12, 0)
    expected = normalize_and_sort_topics(mllib_model.topicsMatrix().toArray())
    assert normalize_and_sort_topics(model.weights) == pytest.approx(expected, abs=0.01)
    assert sorted(model.prior) == pytest.approx(
        sorted(mllib_model.estimatedDocConcentration()), abs=0.05
    )

    digamma = np.vectorize(
        lambda x: (math.lgamma(x + 1e-4) - math.lgamma(x - 1e-4)) / 2e-4
    )
    expected_log_beta = digamma(model.weights) - digamma(model.weights.sum(axis=0))
    mixture_rows = model.with_mixes(documents, "words").collect()
    assert len(mixture_rows) == 3000
    for words, mixture in mixture_rows:
        gamma = np.array(mixture) * (len(words) + model.prior.sum())
        phi = np.exp(
            expected_log_beta[[VOCABULARY.index(word) for word in words]]
            + digamma(gamma)
        )
        updated_gamma = model.prior + (phi / phi.sum(axis=1, keepdims=True)).sum(axis=0)
        assert gamma == pytest.approx(updated_gamma, abs=2e-3)
