"""Run the standard reports for one reporting time and publish each to its own directory."""

import inspect
from collections.abc import Callable, Hashable, Iterable, Mapping
from datetime import datetime
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from railmill.clock import DEFAULT_NOW
from railmill.operators.concurrency import run_concurrently
from railmill.plans.outputs import claim_output, count_published, describe
from railmill.reports import (
    accounts,
    bookings,
    delays,
    demand,
    maintenance,
    revenue,
    seating,
    sheds,
    stations,
    timetable,
    travellers,
    workforce,
)
from railmill.sources import files
from railmill.sources.railway import DataFrameRailway, Railway, Source, open_railway
from railmill.sources.scratch import materialise, workspace, build_writer
from railmill.sources.store import Folder

STANDARD_REPORTS = {
    report.__name__: report
    for report in (
        accounts.booking_bursts,
        accounts.high_cancellation_users,
        accounts.power_users,
        accounts.same_name_users,
        accounts.user_profile_lookup,
        bookings.passengers_by_pnr,
        bookings.pnr_details,
        bookings.upcoming_passenger_journeys,
        bookings.user_trip_history,
        delays.route_delays,
        delays.top_delayed_stations,
        demand.busiest_boarding_stations,
        demand.daily_cancellations,
        demand.daily_passengers,
        demand.popular_trains,
        demand.train_group_size,
        maintenance.locomotive_service_age,
        maintenance.maintenance_crews,
        maintenance.train_maintenance_age,
        revenue.daily_revenue,
        revenue.payment_method_share,
        revenue.top_spenders,
        revenue.train_fare_per_passenger,
        revenue.train_revenue,
        revenue.zone_price_per_passenger,
        revenue.zone_revenue,
        seating.coach_composition,
        seating.seat_availability,
        seating.seat_reconciliation,
        sheds.shed_locomotives,
        stations.city_stations,
        stations.junction_route_counts,
        stations.source_only_stations,
        stations.stations_without_direct_train,
        timetable.route_speed,
        timetable.trains_between_stations,
        timetable.trains_via_station,
        timetable.upcoming_schedule,
        travellers.minor_passengers,
        travellers.passenger_age_groups,
        workforce.department_salaries,
        workforce.division_staffing,
        workforce.role_salaries,
        workforce.staff_by_role,
        workforce.staff_postings,
        workforce.station_ticket_checkers,
        workforce.train_crew,
    )
}

# Many reports read these feeds, so they are cleaned once and reused.
SHARED_FEEDS = ("tickets", "payments", "passengers", "schedules")


def report_suite_run(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: Folder = None,
    now: datetime = DEFAULT_NOW,
    names: Iterable[str] = tuple(STANDARD_REPORTS),
    requests: DataFrame | Iterable[tuple] | None = None,
    options: Mapping[str, Mapping[str, object]] | None = None,
) -> DataFrame:
    """Publish the 47 standard reports, or those in ``names``, and return their row counts.

    Each report is published as ``<output_dir>/<name>`` once complete, and a rerun skips existing
    ones. ``user_profile_lookup`` requires ``requests``, and ``options`` maps report names to extra
    keyword arguments. Reusing a directory requires the same source, time, requests and options.
    """
    names = list(dict.fromkeys([names] if isinstance(names, str) else names))
    options = {name: dict(kwargs) for name, kwargs in (options or {}).items()}
    unknown_names = [
        name for name in (*names, *options) if name not in STANDARD_REPORTS
    ]
    if unknown_names or not names:
        raise ValueError(
            f"expected names of standard reports, got {unknown_names or 'none'}"
        )
    if requests is not None:
        profile_requests = (
            requests if isinstance(requests, DataFrame) else list(requests)
        )
        options["user_profile_lookup"] = {"requests": profile_requests}
    if "user_profile_lookup" in names and not options.get("user_profile_lookup"):
        raise ValueError(
            "user_profile_lookup needs requests; give them, or name the other reports"
        )

    railway = open_railway(spark, source)
    railway.verify()
    settings = railway.origin, now, describe(options)
    folder = claim_output(spark, output_dir, "report_suite_run", *settings)
    published, railway = files.list_names(spark, folder), _CachedRailway(railway)

    def publish_report(name: str) -> None:
        report = STANDARD_REPORTS[name]
        time_kwargs = (
            {"now": now} if "now" in inspect.signature(report).parameters else {}
        )
        df = report(spark, railway, **time_kwargs, **options.get(name, {}))
        with files.publishing(spark, folder, name) as staging_dir:
            build_writer(df, compact=True).parquet(staging_dir)

    with workspace(spark):
        run_concurrently(
            spark, publish_report, [name for name in names if name not in published]
        )
    return count_published(spark, folder, names, "report_name")


class _CachedRailway(Railway):
    """A ``Railway`` that caches cleaned shared feeds and intermediate results on first access."""

    def __init__(self, raw: Railway):
        super().__init__(raw.spark, raw.origin, raw.repeating)
        self._raw = raw
        self._locks: dict[Hashable, Lock] = {}
        self._made: dict[Hashable, DataFrame] = {}

    def delivered(self, name: str) -> DataFrame:
        return self._raw.delivered(name)

    def padded(self, name: str) -> DataFrame:
        return self._raw.padded(name)

    def rows(
        self, name: str, *columns: str, among: DataFrame | None = None
    ) -> DataFrame:
        if name not in SHARED_FEEDS or name not in self.repeating:
            return self._raw.rows(name, *columns, among=among)
        full_table = self._once(name, lambda: self._raw.whole(name))
        cleaned_railway = DataFrameRailway(self.spark, {name: full_table}, repeating=())
        return cleaned_railway.rows(name, *columns, among=among)

    def shared(
        self,
        standalone_df: DataFrame,
        build_shared: Callable[[Railway], DataFrame],
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        df = self._once(
            build_shared, lambda: materialise(build_shared(self), compact=True)
        )
        return (transform(df) if transform else df).select(standalone_df.columns)

    def _once(self, key: Hashable, compute: Callable[[], DataFrame]) -> DataFrame:
        with self._locks.setdefault(key, Lock()):
            if key not in self._made:
                self._made[key] = compute()
        return self._made[key]
