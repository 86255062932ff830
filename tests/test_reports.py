"""Tests for report results, options and physical plans."""

import re
from bisect import bisect_left, bisect_right
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from railmill.clock import DEFAULT_NOW
from railmill.jobs import all_jobs
from railmill.reports import (
    accounts,
    bookings,
    delays,
    demand,
    maintenance,
    revenue,
    seating,
    timetable,
    travellers,
)
from tests import builders as make
from tests.support import (
    SHUFFLE_JOIN_CONF,
    executed_plan,
    query,
    settings,
    collect_tuples,
)

REPORTS = {
    name: job for name, job in all_jobs().items() if ".reports." in job.__module__
}

# Each case is (report name, filter option, output columns the filter applies to).
FILTER_CASES = [
    ("city_stations", "cities", "city"),
    ("leg_occupancy", "runs", "train_id, starting_ts"),
    ("maintenance_crews", "records", "maintenance_id"),
    ("passengers_by_pnr", "pnrs", "pnr"),
    ("pnr_details", "pnrs", "pnr"),
    ("route_timeline", "routes", "route_id"),
    ("run_stop_timeline", "runs", "train_id, starting_ts"),
    ("same_name_users", "names", "user_name"),
    ("seat_availability", "runs", "train_id, starting_ts"),
    ("seat_reconciliation", "trains", "train_id"),
    ("shed_locomotives", "sheds", "shed_id"),
    ("staff_by_role", "roles", "staff_role"),
    ("staff_postings", "staff", "staff_id"),
    ("station_ticket_checkers", "stations", "station_id"),
    ("stations_without_direct_train", "origins", "origin_id"),
    (
        "trains_between_stations",
        "station_pairs",
        "source_station_id, destination_station_id",
    ),
    ("trains_via_station", "stations", "station_id"),
    ("upcoming_passenger_journeys", "travellers", "passenger_name, dob"),
    ("upcoming_schedule", "trains", "train_id"),
    ("user_trip_history", "users", "user_id"),
]


def test_reports_avoid_nested_loop_joins_python_udfs_and_unbounded_broadcasts(
    spark, awkward
):
    with settings(spark, SHUFFLE_JOIN_CONF):
        for name, report in REPORTS.items():
            options = (
                {"requests": [("first", "U1", None)]}
                if name == "user_profile_lookup"
                else {}
            )
            plan = executed_plan(report(spark, awkward, **options))
            assert not re.search(
                "CartesianProduct|NestedLoop|EvalPython|InPandas", plan
            ), name
            assert all(
                "_part" in join for join in re.findall("BroadcastHashJoin.*", plan)
            ), name
            assert "password_hash" not in plan, name


def test_predicate_pushdown_and_column_pruning(spark, awkward):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        lookup_plan = executed_plan(
            bookings.pnr_details(spark, awkward, pnrs=["001", "002"])
        )
        schedule_plan = executed_plan(timetable.upcoming_schedule(spark, awkward))
        revenue_plan = executed_plan(revenue.zone_revenue(spark, awkward))
    assert re.search(r"PushedFilters: \[[^\n]*In\(pnr, \[001,002\]\)", lookup_plan)
    assert "GreaterThan(starting_ts,2026-05-03T12:00)" in schedule_plan
    assert (
        "struct<pnr:string,transaction_id:string,boarding_station:string>"
        in revenue_plan
    )


def test_trip_status_at_run_start_and_end_boundaries(spark, make_railway):
    folder = make_railway(**make.valid_tables())
    epsilon = timedelta(microseconds=1)
    end = make.run()["ending_ts"]
    statuses = [
        bookings.pnr_details(spark, folder, now=now).first().trip_status
        for now in (make.START - epsilon, make.START, end, end + epsilon)
    ]
    assert statuses == ["Upcoming", "In Progress", "In Progress", "Completed"]


def test_shared_payment_counts_per_ticket_by_zone_but_once_in_daily_revenue(
    spark, make_railway
):
    tickets = [make.ticket("1")] * 2 + [
        make.ticket("2", transaction_id="X1", user_id="U2")
    ]
    payments = [
        make.payment("X1"),
        make.payment("X1"),
        make.payment("X9", amount=Decimal("0.01")),
    ]
    folder = make_railway(**make.valid_tables(tickets=tickets, payments=payments))
    assert collect_tuples(revenue.zone_revenue(spark, folder)) == [
        ("Z1", "Zone 1", 200, 2)
    ]
    assert collect_tuples(revenue.daily_revenue(spark, folder)) == [
        (date(2026, 4, 1), 2, 2, Decimal("100.01"), Decimal("50.01"))
    ]


def test_stop_timeline_computes_timestamps_for_overnight_route(spark, make_railway):
    stops = [
        make.stop("C", 9, 250, arrival=3600),
        make.stop("A", 1, 0, departure=79200),
        make.stop("B", 2, 90, arrival=86100, departure=300),
    ]
    start = datetime(2026, 4, 15, 22)
    folder = make_railway(
        routes=[make.route(stops=stops)], schedules=[make.run(starting_ts=start)]
    )
    timeline = timetable.run_stop_timeline(spark, folder).drop(
        "train_id", "starting_ts"
    )
    assert sorted(collect_tuples(timeline)) == [
        (1, "A", None, start, None, None),
        (2, "B", datetime(2026, 4, 15, 23, 55), datetime(2026, 4, 16, 0, 5), 90, 6900),
        (3, "C", datetime(2026, 4, 16, 1), None, 160, 3300),
    ]


def test_passenger_age_group_changes_on_birthday(spark, make_railway):
    folder = make_railway(passengers=[make.passenger(dob=date(2008, 5, 4))])
    assert collect_tuples(travellers.passenger_age_groups(spark, folder)) == [
        ("Less than 18", 1)
    ]
    tomorrow = DEFAULT_NOW + timedelta(days=1)
    assert collect_tuples(
        travellers.passenger_age_groups(spark, folder, now=tomorrow)
    ) == [("18 - 35", 1)]
    assert travellers.minor_passengers(spark, folder, now=tomorrow).isEmpty()


def test_service_interval_is_configurable(spark, make_railway):
    folder = make_railway(**make.valid_tables())
    assert maintenance.overdue_locomotives(spark, folder).isEmpty()
    overdue = maintenance.overdue_locomotives(spark, folder, months=0, days=10)
    assert collect_tuples(overdue) == [
        ("L-T1", "T1", "H1", date(2026, 4, 20), 3, "overdue")
    ]


def test_seat_reconciliation_uses_stored_seat_table(spark, make_railway, output):
    folder = make_railway(
        trains=[make.train(coaches=[make.coach("C1"), make.coach("C2")])]
    )
    seats = [("T1", "C1", "1"), ("T1", "C1", "2"), ("T1", "C9", "1")]
    spark.createDataFrame(
        seats, ["train_id", "coach_code", "seat_number"]
    ).write.parquet(output)
    result = seating.seat_reconciliation(spark, folder, seat_table=output)
    counts = collect_tuples(result, "coach_code", "seats_configured", "seats_defined")
    assert sorted(counts) == [("C1", 4, 2), ("C2", 4, 0)]


def test_profile_requests_match_by_id_or_by_email(spark, make_railway):
    shared_email = "family@post.example"
    emails = {"U1": shared_email, "U2": shared_email, "U3": None}
    users = [make.user(user_id, email=email) for user_id, email in emails.items()]
    requests = [
        ("both", "U1", shared_email),
        ("id", "U3", None),
        ("email", None, shared_email),
        ("nothing", None, None),
        ("swapped", shared_email, "U1"),
        ("variant", None, shared_email.upper()),
    ]
    folder = make_railway(registered_users=users)
    result = accounts.user_profile_lookup(spark, folder, requests=requests)
    assert (
        result.columns == "request_id user_id user_name email dob address phone".split()
    )
    assert sorted(collect_tuples(result, "request_id", "user_id")) == [
        ("both", "U1"),
        ("both", "U2"),
        ("email", "U1"),
        ("email", "U2"),
        ("id", "U3"),
    ]


@pytest.fixture(params=["large", "awkward"])
def estimated(request, data_dir, awkward):
    return str(data_dir / "sf0.1") if request.param == "large" else awkward


def test_approx_unique_customers_are_close_to_exact_counts(spark, estimated):
    counts_sql = " union all ".join(
        f"""select zone_id, '{grain}', date_trunc('{grain}', booking_ts)::date,
                   count(distinct user_id)
            from tickets join stations on station_id = boarding_station
            where user_id is not null and booking_ts is not null group by all"""
        for grain in ("day", "week", "month")
    )
    expected = {row[:3]: row[3] for row in query(estimated, counts_sql)}
    actual = {
        row[:3]: row[3]
        for row in collect_tuples(demand.approx_unique_customers(spark, estimated))
    }
    assert actual == pytest.approx(expected, rel=0.03, abs=1)


def test_approx_delay_percentiles_are_within_rank_tolerance(spark, estimated):
    sql = """select station_id, list_sort(list(coalesce(delay_minutes, 0)))
             from (select distinct * from live_train_status) group by all"""
    sorted_delays = dict(query(estimated, sql))
    actual = collect_tuples(delays.approx_delay_percentiles(spark, estimated))
    assert sorted(station for station, *_ in actual) == sorted(sorted_delays)
    for station, count, *values in actual:
        assert count == len(sorted_delays[station])
        for quantile, value in zip((0.5, 0.9, 0.99), values, strict=True):
            assert value in sorted_delays[station]
            assert (
                bisect_left(sorted_delays[station], value)
                <= (quantile + 0.002) * count + 1
            )
            assert (
                bisect_right(sorted_delays[station], value)
                >= (quantile - 0.002) * count - 1
            )


def test_single_booking_lookup_avoids_full_table_shuffle(spark, sample):
    pnr = bookings.pnr_details(spark, sample).first().pnr
    result = bookings.pnr_details(spark, sample, pnrs=[pnr])
    assert collect_tuples(result)[0][0] == pnr

    def shuffle_row_counts(node):
        if node.nodeName().endswith("QueryStage"):
            yield from shuffle_row_counts(node.plan())
        if node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        for i in range(node.children().size()):
            yield from shuffle_row_counts(node.children().apply(i))

    assert (
        max(
            shuffle_row_counts(
                result._jdf.queryExecution().executedPlan().executedPlan()
            )
        )
        == 1
    )
