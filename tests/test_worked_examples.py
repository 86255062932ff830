"""Check each report against hand-calculated results on a small edge-case dataset."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from railmill.clock import DEFAULT_NOW as NOW
from railmill.jobs import all_jobs
from tests import builders as make
from tests.builders import START
from tests.support import sort_rows, collect_tuples, write_tables

HOUR, CENT = timedelta(hours=1), Decimal("0.01")
TODAY = NOW.date()
LATER = NOW + 24 * HOUR
BOOKED = datetime(2026, 4, 1, 9)
CUT_OFF = date(2026, 3, 29)
OF_AGE_TODAY = date(2008, 5, 3)


def ticket(
    pnr, user_id, transaction_id, journey, train_id, start, passenger_count, booking_ts
):
    return make.ticket(
        pnr,
        user_id=user_id,
        transaction_id=transaction_id,
        boarding_station=journey[0],
        destination_station=journey[1],
        schedule_train_id=train_id,
        schedule_starting_ts=start,
        passenger_count=passenger_count,
        booking_ts=booking_ts,
    )


def stops(station_ids):
    return [
        make.stop(station_id, index, 50 * index)
        for index, station_id in enumerate(station_ids)
    ]


ON_T1 = {"train_id": "T1"}
REFERENCE_TABLES = {
    "stations": [
        make.station("A", is_junction=True, city="Twin"),
        make.station("B", is_junction=None, city="Twin"),
        make.station("C", division_id="D2", zone_id="Z2", zone_name="Zone 2"),
    ],
    "routes": [
        make.route("R1", stops=stops("ABC")),
        make.route("R2", stops=stops("ABA"), total_distance=Decimal(30)),
    ],
    "trains": [
        make.train(
            "T1",
            base_fare=3333 * CENT,
            class_multiplier=150 * CENT,
            coaches=[
                make.coach("C1", 2),
                make.coach("C1", 9),
                make.coach("C2", 120, None, None),
            ],
            shed=make.shed(capacity=1),
        ),
        make.train(
            "T2",
            route_id="R2",
            train_status="Withdrawn",
            coaches=[],
            shed=make.shed(inspection_flag=True),
        ),
        make.train("T3", route_id="R9", shed=None),
    ],
    "registered_users": [
        make.user("U1", user_name="Ana"),
        make.user("U2", user_name="Ana"),
        make.user("U3", user_name="ana"),
    ],
    "staff": [
        make.employee(
            "E1",
            salary=Decimal(100000),
            station_id=None,
            driver=ON_T1,
            checker={"station_id": "B"},
        ),
        make.employee(
            "E2", salary=100000 + CENT, staff_name="Aaron", zone_id="Z2", driver=ON_T1
        ),
        make.employee(
            "E3", staff_role="clerk", division_id="D9", dept_id="P2", guard=ON_T1
        ),
    ],
}
FEEDS = {
    "schedules": [
        make.run("T1", destination_station_id="C"),
        make.run("T1", NOW, destination_station_id="C", ending_ts=None),
        make.run("T2", LATER, destination_station_id="C"),
        make.run("T9", source_station_id="B", destination_station_id="C"),
    ],
    "tickets": [
        ticket("1", "U1", "X1", "AB", "T1", START, 2, BOOKED),
        ticket("2", "U1", "X1", "BC", "T1", START, 1, BOOKED + 0.999 * HOUR),
        ticket("3", "U1", "X3", "CA", "T1", NOW, 0, None),
        ticket("4", "U2", "X4", "AC", "T2", LATER, -1, BOOKED + HOUR),
        ticket("5", None, None, "XC", "T9", START, 4, BOOKED),
    ],
    "payments": [
        make.payment("X1"),
        make.payment("X3", amount=None),
        make.payment("X4", amount=-CENT, payment_method="card", payment_time=None),
        make.payment("X9", amount=CENT),
    ],
    "passengers": [
        make.passenger("1", passenger_name="Kim", dob=OF_AGE_TODAY),
        make.passenger("1", "N2", seat_number="01", dob=date(2008, 5, 4)),
        make.passenger("2", dob=None),
        make.passenger("3"),
        make.passenger("4", train_id="T2", passenger_name="Kim", dob=OF_AGE_TODAY),
        make.passenger("9", dob=date(2030, 1, 1)),
    ],
    "ticket_refunds": [
        make.refund("V1", refund_date=BOOKED.date()),
        make.refund("V2", refund_date=None, refund_amount=Decimal(10)),
        make.refund("V3", refund_date=None, pnr="9"),
    ],
    "maintenance_records": [
        make.record("M1", maintenance_date=CUT_OFF, staff_ids=["E1", "E1", "E9"]),
        make.record(
            "M2",
            train_id="T2",
            maintenance_date=date(2026, 3, 28),
            maintenance_status="In Progress",
            staff_ids=None,
        ),
        make.record("M9", train_id="T9", maintenance_date=None, staff_ids=["E3"]),
    ],
    "live_train_status": [
        make.report(1, delay_minutes=9),
        make.report(2, delay_minutes=None),
        make.report(3, START + HOUR, station_id="B", delay_minutes=5),
        make.report(4, START + 2 * HOUR, station_id="X", delay_minutes=-1),
        make.report(5, schedule_train_id="T9", station_id="B", delay_minutes=2),
    ],
}

# Maps "<report name> <columns to compare>" to expected rows: a list if order matters, else a set.
EXAMPLES = {
    "trains_between_stations train_id destination_station": {("T1", "Station C")},
    "stations_without_direct_train origin_id station_id rank_no": {
        ("A", "B", 1),
        ("B", "A", 1),
    },
    "source_only_stations station_id times_as_source": [("A", 3), ("B", 1)],
    "route_speed route_id avg_hours avg_speed_kmph": [("R1", 2, 50), ("R2", 2, 15)],
    "city_stations station_id station_type": [
        ("C", "Regular"),
        ("B", "Regular"),
        ("A", "Junction"),
    ],
    "junction_route_counts station_id routes_passing_through": [("A", 2)],
    "trains_via_station train_id station_id": {*zip(["T1"] * 3 + ["T2"] * 2, "ABCAB")},
    "upcoming_schedule train_id departure_time": {("T2", LATER)},
    "pnr_details pnr journey_hours ticket_fare trip_status": {
        ("1", 2, 100, "Completed"),
        ("2", 2, 100, "Completed"),
        ("3", None, None, "In Progress"),
        ("4", 2, -CENT, "Upcoming"),
    },
    "seat_availability starting_ts coach_code booked_seats available_seats price_per_seat": {
        (START, "C1", 3, -1, 50),
        (START, "C2", 0, 120, None),
        (NOW, "C1", 1, 1, 50),
        (NOW, "C2", 0, 120, None),
    },
    "user_trip_history pnr trip_no trip_status": {
        ("3", 1, "Past"),
        ("1", 2, "Past"),
        ("2", 3, "Past"),
        ("4", 1, "Upcoming"),
    },
    "upcoming_passenger_journeys pnr departure": {("3", NOW), ("4", LATER)},
    "passengers_by_pnr pnr": [*zip("11234")],
    "coach_composition train_id coach_type total_seats": {
        ("T1", "Sleeper", 2),
        ("T1", None, 120),
        ("T3", "Sleeper", 4),
    },
    "seat_reconciliation seats_configured seats_defined": {(2, 2), (120, 100), (4, 4)},
    "seat_double_bookings starting_ts seat_number claims first_pnr": {
        (START, "1", 2, "1")
    },
    "leg_occupancy train_id starting_ts leg_no on_board": {
        *[
            ("T1", START, 1, 2),
            ("T1", START, 2, 1),
            ("T1", NOW, 1, 0),
            ("T1", NOW, 2, 0),
        ],
        *[
            ("T2", LATER, 1, -1),
            ("T2", LATER, 2, -1),
            ("T9", START, 1, 0),
            ("T9", START, 2, 0),
        ],
    },
    "zone_revenue zone_id total_revenue total_bookings": [
        ("Z2", None, 1),
        ("Z1", 200 - CENT, 3),
    ],
    "train_revenue train_id total_passengers total_revenue": [
        ("T1", 3, 200),
        ("T2", -1, -CENT),
    ],
    "daily_revenue payment_date total_transactions unique_customers avg_ticket_price": [
        (TODAY, 1, 1, -CENT),
        (BOOKED.date(), 3, 1, 50 + CENT),
    ],
    "payment_method_share payment_method revenue_share_percent": [
        ("Card", 100 + CENT),
        ("card", -CENT),
    ],
    "train_fare_per_passenger train_id avg_fare_per_passenger": [
        ("T1", 6667 * CENT),
        ("T2", CENT),
    ],
    "top_spenders user_id total_spent total_bookings": {
        ("U1", 200, 3),
        ("U2", -CENT, 1),
    },
    "zone_price_per_passenger zone_id avg_price_per_passenger": [
        ("Z2", None),
        ("Z1", 100),
    ],
    "net_revenue_rollup area_id net_revenue": {
        *[("A", 40 - CENT), ("B", 100), ("C", 0), ("D2", 0), ("Z2", 0)],
        *[("D1", 140 - CENT), ("Z1", 140 - CENT), ("ALL", 140 - CENT)],
    },
    "fare_reconciliation pnr list_fare difference": {("2", 50, 50)},
    "daily_cancellations booking_date total_bookings cancellation_rate_percent": [
        (TODAY, 1, 200),
        (BOOKED.date(), 4, 25),
    ],
    "busiest_boarding_stations rank_no station_id total_passengers": {
        (1, "A", 1),
        (2, "B", 1),
        (3, "C", 0),
    },
    "passenger_age_groups age_group passenger_count": {
        ("Less than 18", 2),
        ("18 - 35", 2),
        ("35 - 60", 1),
    },
    "minor_passengers pnr passenger_id": [("9", "N1"), ("1", "N2")],
    "popular_trains train_id total_bookings total_passengers": [
        ("T1", 3, 3),
        ("T2", 1, -1),
    ],
    "train_group_size train_id avg_passengers_per_booking": [("T1", 1), ("T2", -1)],
    "daily_passengers total_passengers": [(-1,), (0,), (7,)],
    "weekly_passengers iso_week total_bookings": {(16, 3), (18, 1), (19, 1)},
    "passenger_moving_average total_passengers days_in_window moving_avg": {
        (7, 1, 7),
        (0, 1, 0),
        (-1, 2, -0.5),
    },
    "same_name_users user_id accounts_with_name": {("U1", 2), ("U2", 2)},
    "high_cancellation_users user_id cancellation_rate": [("U1", 6667 * CENT)],
    "booking_bursts user_id hour_slot bookings_in_hour": [
        ("U1", BOOKED, 2),
        ("U2", BOOKED + HOUR, 1),
        ("U1", NOW, 1),
    ],
    "power_users user_id total_bookings": [("U1", 3)],
    "multi_account_passengers passenger_name accounts first_user_id": {
        ("Kim", 2, "U1")
    },
    "route_delays route_id avg_delay_minutes reports": [("R1", 1.5, 4)],
    "top_delayed_stations station_id avg_delay_minutes rank_no": {
        ("B", 3.5, 1),
        ("A", 0, 2),
    },
    "leg_delay_growth to_station_id worsened max_gain_minutes": {
        ("B", 1, 5),
        ("X", 0, -6),
    },
    "staff_postings staff_id city zone_name": {
        ("E1", None, "Zone 1"),
        ("E2", "Twin", "Zone 2"),
    },
    "department_salaries dept_id avg_salary salary_stddev high_earners": [
        ("P1", 100000 + CENT, CENT, 1),
        ("P2", 50000, None, 0),
    ],
    "station_ticket_checkers staff_id station_id fine_log": [("E1", "B", None)],
    "train_crew train_id driver_id guard_id": {
        ("T1", "E1", "E3"),
        ("T1", "E2", "E3"),
        ("T2", None, None),
        ("T3", None, None),
    },
    "staff_by_role staff_id position_in_role": {("E2", 1), ("E1", 2), ("E3", 1)},
    "maintenance_crews staff_id maintenance_date": {("E1", CUT_OFF), ("E3", TODAY)},
    "division_staffing staff_count avg_salary": [(2, 100000 + CENT), (0, None)],
    "role_salaries staff_role total_salary": [
        ("Clerk", 200000 + CENT),
        ("clerk", 50000),
    ],
    "locomotive_service_age days_since_service": [(36,), (35,), (None,)],
    "overdue_locomotives train_id days_overdue reason": {
        ("T2", 1, "overdue"),
        ("T3", None, "never_serviced"),
    },
    "train_maintenance_age train_id maintenance_status": [
        ("T1", "IN_LAST_1 Month 5 Days"),
        ("T2", "OLDER_THAN_1 Month 5 Days"),
        ("T3", "NO_RECORD"),
    ],
    "shed_locomotives shed_id loco_id": [("H1", "L-T1"), ("H1", "L-T2")],
    "shed_inventory capacity free_places utilisation_percent": {(1, -1, 200)},
    "inactive_locomotives_by_zone locomotives inactive_locomotives under_inspection": {
        (2, 1, 1)
    },
    "runs_under_open_maintenance starting_ts bookings booked_passengers": {
        (LATER, 1, -1)
    },
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Duplicate every feed row, then run the reports concurrently to save time."""
    tables = REFERENCE_TABLES | {name: rows * 2 for name, rows in FEEDS.items()}
    folder = write_tables(tmp_path_factory.mktemp("worked"), tables)
    jobs = all_jobs()

    def run_report(name, *columns):
        return collect_tuples(jobs[name](spark, folder), *columns)

    with ThreadPoolExecutor(6) as pool:
        return {
            example: pool.submit(run_report, *example.split()) for example in EXAMPLES
        }


@pytest.mark.parametrize("example", EXAMPLES, ids=lambda example: example.split()[0])
def test_report_returns_expected_rows(results, example):
    actual = results[example].result()
    expected = EXAMPLES[example]
    if isinstance(expected, set):
        actual = sort_rows(actual)
        expected = sort_rows(expected)
    assert actual == expected
