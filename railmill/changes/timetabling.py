"""Schedule new runs from each route's departure and arrival times."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railmill.clock import DEFAULT_NOW
from railmill.database.catalog import SCHEDULE
from railmill.database.folding import is_database, get_lookup_source
from railmill.entities.runs import elapsed_seconds_at_stops, sorted_stops
from railmill.functions.labels import first_matching_label
from railmill.functions.times import SECONDS_PER_DAY, date_or_today, plus_seconds
from railmill.sources.railway import Railway, Source, open_railway
from railmill.sources.schemas import SCHEDULES
from railmill.sources.scratch import materialise
from railmill.sources.store import Folder, TableStore

CREATED = "created"

_ENDPOINT_COLUMNS = ("source_station_id", "destination_station_id")


def timetable_generation(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: Folder = None,
    first_day: date = date(2026, 5, 18),
    last_day: date = date(2026, 5, 31),
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Extend the timetable with one run per train per day, using the train's route timings.

    Returns the outcome for each train and day. No run is created if the train is inactive, has
    maintenance in progress by that day (missing dates default to ``now``), has no route with valid
    endpoints and times, or is already scheduled that day. The full timetable is written to
    ``output_dir``. If that is a database, its own tables are read and the new runs are appended.
    """
    if last_day < first_day:
        raise ValueError("last_day lies before first_day")
    store = TableStore(spark, output_dir)
    railway = get_lookup_source(store, open_railway(spark, source))
    railway.verify("trains", "routes", "stations", "schedules", "maintenance_records")
    target_table = SCHEDULE if is_database(store) else SCHEDULES

    run_date = F.col("starting_ts").cast("date").alias("run_date")
    scheduled_df = (
        railway.delivered("schedules")
        .unionByName(store.read(SCHEDULES))
        .select("train_id", run_date, F.lit(True).alias("scheduled"))
        .filter(F.col("run_date").between(first_day, last_day))
        .distinct()
    )
    outcome = first_matching_label(
        {
            "not_active": F.col("train_status") != "Active",
            "in_workshop": F.col("in_workshop_from") <= F.col("run_date"),
            "bad_route": F.col("departure").isNull(),
            "already_scheduled": F.col("scheduled"),
        },
        otherwise=CREATED,
    )
    start_ts = plus_seconds(F.col("run_date").cast("timestamp_ntz"), F.col("departure"))
    run_columns = {name: F.col(name) for name in ("route_id", *_ENDPOINT_COLUMNS)} | {
        "starting_ts": start_ts,
        "running_time": F.col("running_time"),
        "ending_ts": plus_seconds(start_ts, F.col("running_time")),
    }
    is_created = F.col("outcome") == CREATED
    planned_df = materialise(
        railway.rows("trains", "train_status", "route_id")
        .join(_get_route_timings(railway), "route_id", "left")
        .join(_get_active_maintenance(railway, now), "train_id", "left")
        .withColumn(
            "day", F.explode(F.sequence(F.lit(0), F.lit((last_day - first_day).days)))
        )
        .withColumn("run_date", F.date_add(F.lit(first_day), "day"))
        .join(scheduled_df, ["train_id", "run_date"], "left")
        .withColumn("outcome", outcome)
        .withColumns(
            {name: F.when(is_created, value) for name, value in run_columns.items()}
        )
        .select("train_id", "run_date", "outcome", *run_columns)
    )

    new_runs_df = planned_df.filter(is_created).select(target_table.columns)
    if target_table is SCHEDULES:
        new_runs_df = new_runs_df.unionByName(
            store.unseen(target_table, railway.rows("schedules"))
        )
    store.commit(append={target_table: new_runs_df})
    return planned_df


def _get_route_timings(railway: Railway) -> DataFrame:
    """Return valid routes with their endpoint stations, ``departure`` time and ``running_time``."""
    first_stop = F.get("stops", 0)
    last_stop = F.try_element_at("stops", F.lit(-1))
    departure_offset = F.get("elapsed", 1)
    arrival_offset = F.try_element_at("elapsed", F.lit(-2))
    routes_df = (
        railway.rows("routes")
        .select("route_id", sorted_stops().alias("stops"))
        .withColumn("elapsed", elapsed_seconds_at_stops(F.col("stops")))
        .filter(F.size("stops") >= 2)
        .filter(first_stop["departure_time"].between(0, SECONDS_PER_DAY - 1))
        .filter(last_stop["arrival_time"].between(0, SECONDS_PER_DAY - 1))
        .select(
            "route_id",
            first_stop["station_id"].alias("source_station_id"),
            last_stop["station_id"].alias("destination_station_id"),
            first_stop["departure_time"].alias("departure"),
            (arrival_offset - departure_offset).alias("running_time"),
        )
    )
    for endpoint_column in _ENDPOINT_COLUMNS:
        routes_df = routes_df.join(
            railway.keys("stations").toDF(endpoint_column), endpoint_column
        )
    return routes_df


def _get_active_maintenance(railway: Railway, now: datetime) -> DataFrame:
    return (
        railway.delivered("maintenance_records")
        .filter(F.col("maintenance_status") == "In Progress")
        .groupBy("train_id")
        .agg(F.min(date_or_today("maintenance_date", now)).alias("in_workshop_from"))
    )
