"""Fit linear models with Spark ML, store them as tables and score them as column expressions."""

import math
from collections.abc import Mapping

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railmill.sources.schemas import Table
from railmill.sources.store import TableStore

INTERCEPT = "intercept"
IS_FALLBACK = "is_fallback"


def define_parameter_table(name: str) -> Table:
    """Define a key-value table for model parameters."""
    return Table(name, {"parameter": "string", "value": "double"}, key=("parameter",))


def fit(
    estimator: Estimator,
    examples: DataFrame,
    label: Column,
    features: Mapping[str, Column],
    fallback: Mapping[str, float],
    weight: Column | float = 1.0,
) -> dict[str, float]:
    """Fit the estimator and return its intercept and coefficients, keyed by name.

    Returns ``fallback`` with the ``is_fallback`` parameter set if there are too few examples or
    the label is constant. Raises ``ArithmeticError`` if any fitted parameter is not finite.
    """
    feature_array = F.array(*(feature.cast("double") for feature in features.values()))
    training_df = examples.select(
        label.cast("double").alias("label"),
        F.lit(weight).alias("weight"),
        array_to_vector(feature_array).alias("features"),
    ).persist()
    try:
        count, label_varies = training_df.agg(
            F.count("*"), F.min("label") < F.max("label")
        ).first()
        if count <= len(features) or not label_varies:
            return {**fallback, IS_FALLBACK: 1.0}
        model = estimator.setWeightCol("weight").fit(training_df)
    finally:
        training_df.unpersist()
    weights = [model.intercept, *model.coefficients]
    if not all(map(math.isfinite, weights)):
        raise ArithmeticError(f"the fit gave weights that are not finite: {weights}")
    # Round for reproducibility: partial sums merge in arbitrary order, adding floating-point noise.
    return {
        name: round(value, 6) for name, value in zip([INTERCEPT, *features], weights)
    }


def parameters_to_df(spark: SparkSession, parameters: Mapping[str, float]) -> DataFrame:
    """Convert parameters to a DataFrame with the :func:`define_parameter_table` schema."""
    param_map = F.map_from_arrays(
        F.lit(list(parameters)), F.lit([*map(float, parameters.values())])
    )
    return spark.range(1, numPartitions=1).select(
        F.explode(param_map).alias("parameter", "value")
    )


def read_parameters(store: TableStore, table: Table) -> dict[str, float]:
    if table not in store:
        raise FileNotFoundError(
            f"{store.folder} holds no {table.name}; train the model first"
        )
    return dict(store.read(table).collect())


def weighted_sum(
    parameters: Mapping[str, float], features: Mapping[str, Column]
) -> Column:
    """Build the linear predictor expression, ignoring features that have no coefficient."""
    terms = (
        feature * parameters[name]
        for name, feature in features.items()
        if name in parameters
    )
    return sum(terms, F.lit(parameters.get(INTERCEPT, 0.0)))
