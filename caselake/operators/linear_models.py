"""Regularised linear models over sets of text tokens, trained with MLlib."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, transform, xxhash64

# Caps the model size regardless of vocabulary size, since the model is sent to every task.
_NUM_HASH_BUCKETS = 2**22
_MAX_ITERATIONS = 30


def bucket_of(token: Column) -> Column:
    """Return a token's feature hashing bucket. Tokens may collide, but none is dropped."""
    return pmod(xxhash64(token), lit(_NUM_HASH_BUCKETS)).cast("string")


def with_hash_buckets(df: DataFrame, tokens_col: str) -> DataFrame:
    """Add a ``buckets`` column with the hash bucket of each token in the array ``tokens_col``."""
    return df.withColumn("buckets", transform(tokens_col, bucket_of))


def fit_vectorizer(bucketed: DataFrame) -> CountVectorizerModel:
    """Fit a binary ``features`` vectorizer on only the buckets in use, to keep models compact."""
    params = {"inputCol": "buckets", "outputCol": "features", "binary": True}
    return CountVectorizer(vocabSize=_NUM_HASH_BUCKETS, **params).fit(bucketed)


def predict_from_tokens(
    train_df: DataFrame,
    test_df: DataFrame,
    classify: bool,
    penalty: float,
    default: float,
) -> DataFrame:
    """Train on ``label`` and the non-empty set ``tokens``, and add ``prediction`` to ``test_df``.

    With ``classify`` the prediction is the probability of label 1, otherwise the expected label.
    ``penalty`` is the L2 strength relative to the summed loss, so its effect decreases as training
    data grows. If all labels are equal that label is predicted, and if there are none, ``default``.
    """
    n, min_label, max_label = train_df.agg(
        count("*"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return test_df.withColumn("prediction", lit(float(min_label if n else default)))

    train_df = with_hash_buckets(train_df, "tokens")
    vectorizer = fit_vectorizer(train_df)
    params = {
        "regParam": penalty / n,
        "standardization": False,
        "maxIter": _MAX_ITERATIONS,
    }
    if classify:
        estimator = LogisticRegression(family="binomial", **params)
        prediction = vector_to_array("probability")[1]
    else:
        estimator = LinearRegression(solver="l-bfgs", **params)
        prediction = col("prediction")
    model = estimator.fit(vectorizer.transform(train_df))
    scored = model.transform(vectorizer.transform(with_hash_buckets(test_df, "tokens")))
    return scored.select(*test_df.columns, prediction.alias("prediction"))
