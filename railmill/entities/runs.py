"""Train runs, their stops and their reported delays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railmill.functions.amounts import or_zero
from railmill.functions.lists import sort_by_field
from railmill.functions.times import seconds_since_first
from railmill.operators.ranking import last_per_key
from railmill.sources.railway import Railway
from railmill.sources.schemas import RUN_KEY, SCHEDULED_RUN_KEY

# Sort order for status reports: a later report supersedes an earlier one.
REPORT_ORDER = ("reported_time", "report_id")


def rename_run_columns(rows: DataFrame) -> DataFrame:
    """Rename the run key columns of tickets or reports to match the schedules table."""
    return rows.withColumnsRenamed(dict(zip(SCHEDULED_RUN_KEY, RUN_KEY, strict=True)))


def sorted_stops() -> Column:
    """Return a route's stops sorted by ``visiting_order``, dropping those where it is null."""
    return sort_by_field(F.col("stops"), "visiting_order")


def elapsed_seconds_at_stops(stops: Column) -> Column:
    """Return alternating arrival and departure offsets in seconds from the route's first time."""
    times = F.transform(
        stops, lambda stop: F.array(stop["arrival_time"], stop["departure_time"])
    )
    return seconds_since_first(F.flatten(times))


def get_current_delays(railway: Railway) -> DataFrame:
    """Return the latest report per run and station, treating a null delay as on time."""
    reports = rename_run_columns(railway.delivered("live_train_status")).select(
        *RUN_KEY, "station_id", *REPORT_ORDER, or_zero("delay_minutes")
    )
    return last_per_key(reports, [*RUN_KEY, "station_id"], *REPORT_ORDER)
