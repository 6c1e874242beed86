"""Linear and logistic regression, regularised by a weak prior of zero effect.

The prior is a small set of pseudo-observations. It prevents overfitting on a new sensor network
with only a few days of history, allows fitting on an empty training set, and has a negligible
effect at realistic data volumes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit

from airshed.sources.scratch import materialize


def _fit(
    estimator: Estimator,
    examples: DataFrame,
    features: Sequence[str],
    prior_labels: Sequence[float],
    prior_weight: float,
) -> PipelineModel:
    # For each prior label, generate a one-hot row per feature plus an all-zero row.
    prior = examples.sparkSession.range(0, len(features) + 1, numPartitions=1).select(
        *((col("id") == index).cast("double") for index in range(len(features))),
        explode(lit(list(prior_labels))),
        lit(prior_weight),
    )
    if "weight" not in examples.columns:
        examples = examples.withColumn("weight", lit(1))
    train_df = examples.select(
        *(col(c).cast("double") for c in (*features, "label", "weight"))
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return Pipeline(stages=[assembler, estimator]).fit(
        materialize(train_df.union(prior))
    )


def fit_linear(examples: DataFrame, features: Sequence[str]) -> PipelineModel:
    """Fit a least-squares regression for ``label`` without an intercept, in a single pass."""
    estimator = LinearRegression(
        weightCol="weight", fitIntercept=False, solver="normal"
    )
    return _fit(estimator, examples, features, prior_labels=[0.0], prior_weight=3.0)


def fit_logistic(examples: DataFrame, features: Sequence[str]) -> PipelineModel:
    """Fit a logistic regression for a boolean ``label``, using the ``weight`` column if present."""
    estimator = LogisticRegression(
        weightCol="weight", probabilityCol="chances", tol=1e-5
    )
    return _fit(
        estimator, examples, features, prior_labels=[0.0, 1.0], prior_weight=0.5
    )


def probability() -> Column:
    """Extract the positive-class probability from rows scored by a ``fit_logistic`` model."""
    return vector_to_array(col("chances"))[1].alias("probability")
