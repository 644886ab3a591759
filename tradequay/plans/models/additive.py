"""Ridge-penalized additive models over hashed features.

Training data is pre-aggregated to one weighted row per feature combination, so the optimizer's input grows very
little with data volume. Feature hashing needs no vocabulary, and a null or unseen value
contributes nothing beyond the intercept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradequay.operators.aggregates import summarize
from tradequay.sources.scratch import materialize_with_metrics, create_scratch_path

NUM_HASHED_FEATURES = 2**14
MAX_ITERATIONS = 30

# Regularization pseudo-count: each coefficient is shrunk as if this many extra rows had shown no effect.
PRIOR_ROWS = 3.0


def _hash_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Hash columns into a feature vector. String and boolean columns are categorical; numeric ones are continuous."""
    return FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    ).transform(df)


def _settings(row_count: int) -> dict:
    return {
        "weightCol": "rows",
        "regParam": PRIOR_ROWS / row_count,
        "standardization": False,
        "maxIter": MAX_ITERATIONS,
        "tol": 1e-4,
    }


def predict_mean(
    train_df: DataFrame,
    score_df: DataFrame,
    feature_cols: Sequence[str],
    target: str,
    default: float,
) -> DataFrame:
    """Fit a linear regression and add its ``prediction`` to ``score_df``, using ``default`` if there is no training data."""
    aggregated = summarize(
        train_df, feature_cols, label=f"avg({target})", rows="count(*)"
    )
    aggregated, metrics = materialize_with_metrics(
        aggregated,
        "training-cells",
        rows="sum(rows)",
        low="min(label)",
        high="max(label)",
    )
    if metrics["low"] == metrics["high"]:
        return score_df.withColumn(
            "prediction", F.lit(metrics["low"] if metrics["rows"] else default)
        )
    model = LinearRegression(solver="l-bfgs", **_settings(metrics["rows"])).fit(
        _hash_features(aggregated, feature_cols)
    )
    return model.transform(_hash_features(score_df, feature_cols)).drop("features")


def predict_probability(
    train_df: DataFrame,
    score_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
) -> DataFrame:
    """Fit a logistic regression on a 0/1 label and add the positive-class probability to ``score_df`` as ``prediction``."""
    aggregated = summarize(train_df, [*feature_cols, label_col], rows="count(*)")
    aggregated, metrics = materialize_with_metrics(
        aggregated,
        "training-cells",
        rows="sum(rows)",
        positives=f"sum(rows * {label_col})",
    )
    row_count = metrics["rows"] or 0
    positive_count = metrics["positives"] or 0
    if positive_count in (0, row_count):
        return score_df.withColumn(
            "prediction", F.lit((positive_count + 1) / (row_count + 2))
        )
    model = LogisticRegression(labelCol=label_col, **_settings(row_count)).fit(
        _hash_features(aggregated, feature_cols)
    )
    # Save and reload the model to drop its SparkSession reference, which cannot always be serialized to executors.
    path = create_scratch_path(score_df.sparkSession, "model")
    model.save(path)
    scored = LogisticRegressionModel.load(path).transform(
        _hash_features(score_df, feature_cols)
    )
    return scored.select(
        *score_df.columns, vector_to_array(F.col("probability"))[1].alias("prediction")
    )
