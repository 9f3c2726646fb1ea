"""Shared model utilities: the train/test split, feature hashing and linear scoring."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    from_json,
    get,
    greatest,
    least,
    lit,
    unwrap_udt,
    when,
    zip_with,
)

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"
HOLDOUT_MODULUS = 5

# Feature hashing needs no fitting pass, handles unseen values and keeps the model size fixed.
NUM_HASHED_FEATURES = 2**15


def role(is_labelled: Column) -> Column:
    """Assign each row to the train, test or unlabelled split.

    Entire disasters are held out. Projects from the same disaster are correlated, so splitting by
    project would leak information and inflate the test metrics.
    """
    is_holdout = col("disaster_number") % HOLDOUT_MODULUS == 0
    return when(is_labelled, when(is_holdout, TEST).otherwise(TRAIN)).otherwise(
        UNLABELLED
    )


def training_rows(df: DataFrame) -> DataFrame:
    return df.filter(col("role") == TRAIN)


def with_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a hashed ``features`` vector. Strings are categorical, numbers are continuous and nulls are ignored."""
    return FeatureHasher(
        inputCols=list(columns), outputCol="features", numFeatures=NUM_HASHED_FEATURES
    ).transform(df)


def linear_score(model: LinearRegressionModel | LogisticRegressionModel) -> Column:
    """Return the dot product of the model's coefficients and ``features``, plus the intercept.

    This avoids ``transform``, which also sends the model's training summary to the executors. The summary
    references the session, which Spark cannot serialize once any of its jobs has used observed metrics.
    """
    weights = from_json(
        lit(json.dumps(model.coefficients.toArray().tolist())), "array<double>"
    )
    features = unwrap_udt("features")
    terms = zip_with(
        features["indices"],
        features["values"],
        lambda index, value: get(weights, index) * value,
    )
    return aggregate(terms, lit(model.intercept), lambda total, term: total + term)


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    return least(greatest(value, lit(lower_bound)), lit(upper_bound))
