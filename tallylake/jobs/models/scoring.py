"""Fit a logistic regression on one table and score another."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallylake.session import new_shared_temp_path

NUM_HASHED_FEATURES = 1 << 16
REGULARIZATION = 1e-3
MAX_ITERATIONS = 25
TOLERANCE = 1e-4
# Round for reproducibility: further digits depend on the summation order across tasks.
DECIMALS = 6


def with_probability(
    training_df: DataFrame,
    scoring_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    output_col: str,
    *,
    num_features: int = NUM_HASHED_FEATURES,
) -> DataFrame:
    """Add ``output_col`` to ``scoring_df``: the probability that boolean ``label_col`` is true.

    Numeric features should be roughly unit scale. String features are hashed into ``num_features``
    buckets, so unseen categories need no lookup or refit; allow several buckets per category. Null
    features are ignored. If the training set is empty, every row gets a probability of 0.5.
    """
    if training_df.isEmpty():
        return scoring_df.withColumn(output_col, lit(0.5))
    hasher = FeatureHasher(
        inputCols=list(feature_cols), outputCol="_x", numFeatures=num_features
    )
    regression = LogisticRegression(
        featuresCol="_x",
        labelCol="_y",
        probabilityCol="_p",
        family="binomial",
        standardization=False,
        regParam=REGULARIZATION,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    hashed_df = hasher.transform(
        training_df.withColumn("_y", col(label_col).cast("double"))
    )
    # A freshly fitted model serializes its training summary, including the session, into every
    # scoring task. Save and reload it to keep only the coefficients.
    model_path = new_shared_temp_path(scoring_df.sparkSession, "model")
    regression.fit(hashed_df).save(model_path)
    model = LogisticRegressionModel.load(model_path)
    probability = F.round(vector_to_array(col("_p"))[1], DECIMALS).alias(output_col)
    return model.transform(hasher.transform(scoring_df)).select(
        *scoring_df.columns, probability
    )
