"""Forecast daily passenger demand per zone from advance bookings."""

from datetime import date, datetime, timedelta

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railmill.clock import DEFAULT_NOW
from railmill.entities.places import join_station
from railmill.functions.amounts import or_zero
from railmill.models import DEFAULT_TRAIN_BEFORE, linear
from railmill.sources.railway import Railway, Source, open_railway
from railmill.sources.schemas import Table
from railmill.sources.scratch import materialise, workspace
from railmill.sources.store import Folder, TableStore

PARAMETERS = linear.define_parameter_table("demand_forecast_parameters")
ZONE_LEVELS = Table(
    "zone_demand_levels",
    {"zone_id": "string", "usual_pickup": "double", "usual_network_booked": "double"},
    key=("zone_id",),
)


def passenger_demand_forecast(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: Folder = None,
    now: datetime = DEFAULT_NOW,
    first_day: date = date(2026, 3, 2),
    last_day: date | None = None,
    train_before: datetime = DEFAULT_TRAIN_BEFORE,
    days_ahead: int = 7,
    retrain: bool = True,
) -> DataFrame:
    """Forecast daily boardings per zone for travel dates on or after ``train_before``.

    The forecast is the passenger count booked more than ``days_ahead`` days in advance plus the
    predicted pickup (later bookings). Pickup is modelled from the zone's advance bookings, its
    average pickup and the network-wide booking pace, which captures weekend and holiday effects.
    ``last_day`` defaults to yesterday and can be at most ``days_ahead`` days in the future.
    """
    last_day = last_day or now.date() - timedelta(days=1)
    if not first_day <= last_day <= now.date() + timedelta(days=days_ahead):
        raise ValueError(
            f"cannot forecast the days from {first_day} to {last_day} at {now}"
        )
    railway = open_railway(spark, source)
    store = TableStore(spark, output_dir)
    with workspace(spark) as persist_result:
        examples = materialise(
            _build_examples(railway, first_day, last_day, days_ahead)
        )
        is_training = F.col("travel_date") < train_before.date()
        if retrain:
            _train(examples.filter(is_training), store)
        pickup = linear.weighted_sum(
            linear.read_parameters(store, PARAMETERS), _build_features()
        )
        return persist_result(
            examples.filter(~is_training)
            .join(store.read(ZONE_LEVELS), "zone_id", "left")
            .withColumn(
                "forecast", F.greatest(F.col("booked_ahead") + pickup, F.lit(0.0))
            )
            .select(
                "zone_id",
                "travel_date",
                "booked_ahead",
                "actual_passengers",
                "forecast",
            )
        )


def _build_examples(
    railway: Railway, first_day: date, last_day: date, days_ahead: int
) -> DataFrame:
    """Aggregate passenger counts by zone and date, zero-filling dates without passengers."""
    is_advance_booking = F.col("booking_ts").cast("date") < F.date_sub(
        "travel_date", days_ahead
    )
    metrics = ("booked_ahead", "actual_passengers")
    station_demand = (
        railway.rows(
            "tickets",
            "boarding_station",
            "schedule_starting_ts",
            "booking_ts",
            "passenger_count",
        )
        .withColumn("travel_date", F.col("schedule_starting_ts").cast("date"))
        .filter(F.col("travel_date").between(first_day, last_day))
        .groupBy("boarding_station", "travel_date")
        .agg(
            F.sum(F.when(is_advance_booking, F.col("passenger_count"))).alias(
                "booked_ahead"
            ),
            F.sum("passenger_count").alias("actual_passengers"),
        )
    )
    date_spine = F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias(
        "travel_date"
    )
    zone_dates = (
        railway.rows("stations")
        .select("zone_id")
        .distinct()
        .select("zone_id", date_spine)
    )
    return (
        join_station(station_demand, railway, "boarding_station", zone_id="zone_id")
        .unionByName(zone_dates, allowMissingColumns=True)
        .groupBy("zone_id", "travel_date")
        .agg(*(F.sum(or_zero(name)).alias(name) for name in metrics))
        .withColumn(
            "network_booked",
            F.sum("booked_ahead").over(Window.partitionBy("travel_date")),
        )
    )


def _build_features() -> dict[str, Column]:
    avg_pickup = F.coalesce("usual_pickup", F.lit(0.0))
    pace = F.coalesce(
        F.try_divide("network_booked", "usual_network_booked"), F.lit(1.0)
    )
    return {
        "own_bookings": F.col("booked_ahead"),
        "usual": avg_pickup,
        "usual_at_pace": avg_pickup * pace,
    }


def _train(examples: DataFrame, store: TableStore) -> None:
    pickup = F.col("actual_passengers") - F.col("booked_ahead")
    baselines = examples.groupBy("zone_id").agg(
        F.avg(pickup).alias("usual_pickup"),
        F.avg("network_booked").alias("usual_network_booked"),
    )
    parameters = linear.fit(
        LinearRegression(solver="normal", fitIntercept=False, regParam=1e-3),
        examples.join(baselines, "zone_id"),
        pickup,
        _build_features(),
        fallback={"usual": 1.0},
        # Variance grows with the count, so the hub's zone would dominate an unweighted fit.
        weight=1 / (F.abs("usual_pickup") + 1),
    )
    store.commit(
        replace={
            PARAMETERS: linear.parameters_to_df(store.spark, parameters),
            ZONE_LEVELS: baselines,
        }
    )
