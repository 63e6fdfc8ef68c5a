"""Logistic regression over named feature columns."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.operators.literals import create_literal_df
from cellmeter.workspace import materialize

Model = GeneralizedLinearRegressionModel

# Weight of each pseudo-observation in the prior, relative to one training example.
PRIOR_WEIGHT = 0.5

# Convergence tolerance: fitting stops when no coefficient changes by more than this.
TOLERANCE = 1e-3


def fit(examples: DataFrame, features: Sequence[str]) -> Model:
    """Fit a logistic regression of the boolean ``label`` column on ``features``, which must be non-null.

    Identical examples are aggregated into one weighted row, so low-cardinality features give a small
    training set without sampling. Newton's method converges in about ten iterations.
    """
    weighted = materialize(
        examples.groupBy(*features, "label").agg(F.count("*").alias("weight")),
        "examples",
    )
    observed = weighted.select(
        F.array(*(F.col(name).cast("double") for name in features)).alias("x"),
        "label",
        "weight",
    )
    training_data = observed.unionByName(
        _build_prior_examples(weighted.sparkSession, len(features))
    ).select(
        array_to_vector("x").alias("features"),
        F.col("label").cast("double"),
        # Normalize the weights: values above 1 give extreme initial estimates that can make the solver diverge.
        (F.col("weight") / (weighted.agg(F.max("weight")).first()[0] or 1)).alias(
            "weight"
        ),
    )
    return GeneralizedLinearRegression(
        family="binomial", weightCol="weight", tol=TOLERANCE
    ).fit(training_data)


def predict_probability(model: Model, features: Sequence[str]) -> Column:
    """Return the positive-class probability as a native column expression over ``features``."""
    coefficients = zip(features, model.coefficients.toArray().tolist(), strict=True)
    margin = sum(
        (F.col(name).cast("double") * coef for name, coef in coefficients),
        F.lit(model.intercept),
    )
    return 1 / (1 + F.exp(-margin))


def _build_prior_examples(spark: SparkSession, num_features: int) -> DataFrame:
    """Build one low-weight pseudo-observation per class for each one-hot vector and for the zero vector.

    These regularize the fit: they shrink coefficients toward zero where data is scarce, and keep them finite
    even if a feature is constant or a class is missing.
    """
    classes = create_literal_df(spark, [(False,), (True,)], "label boolean")
    feature_indices = F.sequence(F.lit(1), F.lit(num_features))
    return classes.withColumn(
        "axis", F.explode(F.array_append(feature_indices, 0))
    ).select(
        F.transform(
            feature_indices, lambda index: (index == F.col("axis")).cast("double")
        ).alias("x"),
        "label",
        F.lit(PRIOR_WEIGHT).alias("weight"),
    )
