"""Feature engineering for the estimators: tokenize row attributes and count the tokens."""

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, SQLTransformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_prepend,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    upper,
)

from fareledger.functions.columns import ColumnOrName, col
from fareledger.sources.scratch import new_scratch_path

NUM_HASH_BUCKETS = 2**18


def category_tokens(**features: ColumnOrName) -> Column:
    """Return one ``name=value`` token per feature. Null is treated as a separate category."""
    return array(
        *[
            concat_ws("=", lit(name), col(value).cast("string"))
            for name, value in features.items()
        ]
    )


def word_tokens(text: ColumnOrName) -> Column:
    """Tokenize text into case-folded words, prepending a start token even if the text is empty."""
    case_folded = lower(upper(lower(text)))
    return array_prepend(
        regexp_extract_all(case_folded, lit(r"[\p{L}\p{M}\p{N}]+"), 0), "^"
    )


def fit_on_tokens(training_df: DataFrame, estimator: Estimator) -> PipelineModel:
    """Fit a pipeline on the ``tokens`` and ``label`` columns.

    Tokens are hashed into a fixed number of buckets, and each non-empty bucket becomes a feature.
    No token is dropped, and the model size stays bounded regardless of data volume.
    """
    buckets_expr = (
        f"transform(tokens, token -> string(pmod(xxhash64(token), {NUM_HASH_BUCKETS})))"
    )
    hasher = SQLTransformer(
        statement=f"SELECT *, {buckets_expr} AS slots FROM __THIS__"
    )
    vectorizer = CountVectorizer(
        inputCol="slots", outputCol="features", vocabSize=NUM_HASH_BUCKETS
    )
    *feature_stages, model = (
        Pipeline(stages=[hasher, vectorizer, estimator]).fit(training_df).stages
    )
    return PipelineModel(
        [*feature_stages, _strip_training_summary(model, training_df.sparkSession)]
    )


def _strip_training_summary(model: Model, spark: SparkSession) -> Model:
    """Save and reload the model to drop its training summary.

    The summary can reference the session and would be serialized with the model for every task.
    A session that has observed a metric is not serializable.
    """
    if not getattr(model, "hasSummary", False):
        return model
    path = new_scratch_path(spark, "model")
    model.write().session(spark).save(path)
    return model.read().session(spark).load(path)
