"""Train delay reports. Null delays count as zero, and early running as a negative delay."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railmill.entities.runs import REPORT_ORDER, get_current_delays
from railmill.functions.amounts import or_zero, rounded_mean
from railmill.operators.ranking import top_n
from railmill.sources.railway import Railway, Source, open_railway
from railmill.sources.schemas import RUN_KEY

DELAY_QUANTILES = {"p50_delay": 0.5, "p90_delay": 0.9, "p99_delay": 0.99}


def route_delays(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean of the current delay reports for each route, highest first.

    A diverted run is attributed to the route that it actually takes.
    """
    railway = open_railway(spark, source)
    route_stats = (
        railway.shared(_get_stop_delays(railway), _get_stop_delays)
        .join(railway.rows("schedules", "route_id"), list(RUN_KEY))
        .groupBy("route_id")
        .agg(*_delay_aggregates())
    )
    return (
        railway.rows("routes", "route_name")
        .join(route_stats, "route_id")
        .orderBy(F.desc("avg_delay_minutes"), "route_id")
    )


def top_delayed_stations(
    spark: SparkSession, source: Source, *, limit: int = 5
) -> DataFrame:
    """Return the stations with the highest mean current delay, breaking ties by most reports."""
    railway = open_railway(spark, source)
    station_stats = (
        railway.shared(_get_stop_delays(railway), _get_stop_delays)
        .groupBy("station_id")
        .agg(*_delay_aggregates())
    )
    stations = railway.rows("stations", "station_name", "city").join(
        station_stats, "station_id"
    )
    return top_n(
        stations, limit, F.desc("avg_delay_minutes"), F.desc("reports"), "station_id"
    )


def leg_delay_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the change in delay between each pair of consecutive reporting stations.

    Each run's window partition holds one report per station, regardless of how many were sent.
    """
    run_window = Window.partitionBy("starting_ts", "train_id").orderBy(*REPORT_ORDER)
    delay_change = F.col("delay_minutes").cast("bigint") - F.lag("delay_minutes").over(
        run_window
    )
    return (
        get_current_delays(open_railway(spark, source))
        .select(
            F.lag("station_id").over(run_window).alias("from_station_id"),
            F.col("station_id").alias("to_station_id"),
            delay_change.alias("gain"),
        )
        .filter(F.col("from_station_id").isNotNull())
        .groupBy("from_station_id", "to_station_id")
        .agg(
            F.count("*").alias("passages"),
            F.count_if(F.col("gain") > 0).alias("worsened"),
            F.max("gain").alias("max_gain_minutes"),
            rounded_mean("gain").alias("avg_gain_minutes"),
        )
    )


def approx_delay_percentiles(
    spark: SparkSession, source: Source, *, accuracy: int = 2000
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of all delays reported at each station.

    Each value is an observed delay, with a relative rank error of about ``1 / accuracy``. Tasks
    shuffle bounded-size sketches, so no single task processes all of a busy station's reports.
    """
    quantiles = F.percentile_approx(
        or_zero("delay_minutes"), [*DELAY_QUANTILES.values()], accuracy
    )
    quantile_cols = (
        F.col("quantiles")[index].alias(name)
        for index, name in enumerate(DELAY_QUANTILES)
    )
    return (
        open_railway(spark, source)
        .rows("live_train_status", "station_id", "delay_minutes")
        .groupBy("station_id")
        .agg(F.count("*").alias("reports"), quantiles.alias("quantiles"))
        .select("station_id", "reports", *quantile_cols)
    )


def _get_stop_delays(railway: Railway) -> DataFrame:
    return get_current_delays(railway).drop(*REPORT_ORDER)


def _delay_aggregates() -> list[Column]:
    return [
        rounded_mean("delay_minutes").alias("avg_delay_minutes"),
        F.count("*").alias("reports"),
    ]
