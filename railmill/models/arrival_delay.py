"""Predict a run's arrival delay at the time it departs from its source station."""

from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railmill.entities.runs import get_current_delays
from railmill.functions.times import timestamp
from railmill.models import DEFAULT_TRAIN_BEFORE, linear
from railmill.sources.railway import Railway, Source, open_railway
from railmill.sources.schemas import RUN_KEY, Table
from railmill.sources.scratch import materialise, workspace
from railmill.sources.store import Folder, TableStore

PARAMETERS = linear.define_parameter_table("arrival_delay_parameters")
ROUTE_GAINS = Table(
    "route_gains", {"route_id": "string", "route_gain": "double"}, ("route_id",)
)

# Pseudo-count of zero-gain runs used to shrink each route's median delay gain towards zero.
PRIOR_RUNS = 2


def arrival_delay_model(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: Folder = None,
    train_before: datetime = DEFAULT_TRAIN_BEFORE,
    retrain: bool = True,
    include_running: bool = False,
) -> DataFrame:
    """Predict destination delay from source delay for runs starting at or after ``train_before``.

    Most of the source delay propagates, adjusted by the route gain: the delay a route typically
    adds or recovers. To limit the effect of multi-hour outliers, the gain is a median and the
    regression uses Huber loss. Without training data, predictions fall back to the source delay.
    Completed runs are returned with their actual delay; ``include_running`` adds in-progress runs.
    """
    railway = open_railway(spark, source)
    store = TableStore(spark, output_dir)
    with workspace(spark) as persist_result:
        examples = materialise(_build_examples(railway))
        is_training = F.col("starting_ts") < timestamp(train_before)
        has_arrived = F.col("actual_delay").isNotNull()
        if retrain:
            _train(examples.filter(is_training & has_arrived), store)
        prediction = linear.weighted_sum(
            linear.read_parameters(store, PARAMETERS), _build_features()
        )
        return persist_result(
            examples.filter(~is_training & (has_arrived | include_running))
            .join(store.read(ROUTE_GAINS), "route_id", "left")
            .withColumn("predicted_delay", F.greatest(prediction, F.lit(0.0)))
            .select(*RUN_KEY, "source_delay", "actual_delay", "predicted_delay")
        )


def _build_examples(railway: Railway) -> DataFrame:
    """Return current source and destination delays for departed runs with distinct endpoints."""
    endpoints = ("source_station_id", "destination_station_id")
    runs = railway.rows("schedules", "route_id", *endpoints).filter(
        F.col(endpoints[0]) != F.col(endpoints[1])
    )
    source_delay, destination_delay = (
        F.max(F.when(F.col("station_id") == F.col(name), F.col("delay_minutes")))
        for name in endpoints
    )
    return (
        get_current_delays(railway)
        .join(runs, list(RUN_KEY))
        .groupBy(*RUN_KEY, "route_id")
        .agg(
            source_delay.alias("source_delay"), destination_delay.alias("actual_delay")
        )
        .dropna(subset="source_delay")
    )


def _build_features() -> dict[str, Column]:
    clipped_delay = F.greatest("source_delay", F.lit(0))
    route_gain = F.coalesce("route_gain", F.lit(0.0))
    return {
        "source_delay": clipped_delay,
        "recoverable_delay": F.log1p(clipped_delay),
        "route_gain": route_gain,
        "route_gain_when_late": route_gain * F.log1p(clipped_delay),
    }


def _train(examples: DataFrame, store: TableStore) -> None:
    delay_gain = F.col("actual_delay").cast("double") - F.col("source_delay")
    shrinkage_factor = F.count("*") / (F.count("*") + PRIOR_RUNS)
    smoothed_gain = (F.percentile_approx(delay_gain, 0.5) * shrinkage_factor).alias(
        "route_gain"
    )
    gains = materialise(examples.groupBy("route_id").agg(smoothed_gain))
    parameters = linear.fit(
        LinearRegression(loss="huber", maxIter=25, tol=1e-4),
        examples.join(gains, "route_id"),
        F.col("actual_delay"),
        _build_features(),
        fallback={"source_delay": 1.0},
    )
    store.commit(
        replace={
            PARAMETERS: linear.parameters_to_df(store.spark, parameters),
            ROUTE_GAINS: gains,
        }
    )
