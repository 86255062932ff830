"""Tests for appends, deletes, key updates, scheduling and seat allocation in a database."""

import shutil
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest

from railmill.changes.additions import database_append
from railmill.changes.cascades import database_delete, delete_request_run
from railmill.changes.loads import seat_generation
from railmill.changes.renumbering import key_update_cascade
from railmill.changes.timetabling import timetable_generation
from railmill.changes.transfers import staff_transfer_merge
from railmill.changes.waitlist import waitlist_seat_allocation
from railmill.database.catalog import RELATIONS
from railmill.plans.database import database_build
from railmill.sources.changed import OverlayRailway
from railmill.sources.schemas import DELETE_REQUESTS
from tests import builders as make
from tests.support import append_raw_file, select, collect_tuples, write_tables

OVERNIGHT_STOPS = [
    make.stop("A", 1, 0, departure=23 * 3600),
    make.stop("B", 2, 100, arrival=3600),
]


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    tables = make.valid_tables(
        routes=[make.route(stops=OVERNIGHT_STOPS)],
        trains=[make.train("T1"), make.train("T2"), make.train("T3", coaches=[])],
        staff=[make.employee(checker={"station_id": "A"}), make.employee("E2")],
        schedules=[make.run("T1"), make.run("T2")],
        passengers=[make.passenger(), make.passenger("1", "N2", seat_number=None)],
        maintenance_records=[
            make.record("M2", train_id="T2"),
            make.record("M3", train_id="T3"),
        ],
        live_train_status=[make.report(1), make.report(2, schedule_train_id="T2")],
    )
    database_dir = tmp_path_factory.mktemp("built")
    raw_dir = tmp_path_factory.mktemp("raw")
    database_build(
        spark, write_tables(raw_dir, tables), output_dir=database_dir, registers=True
    )
    return database_dir


@pytest.fixture
def database(built, output):
    return shutil.copytree(built, output)


@pytest.fixture
def delivery(tmp_path):
    def write_batch(**tables):
        for name, rows in tables.items():
            append_raw_file(tmp_path / "delivery", name, rows)
        return str(tmp_path / "delivery")

    return write_batch


def orphans(folder):
    """Count orphaned foreign key references by querying the Parquet files with DuckDB."""
    count_queries = (
        f"""select count(*) from '{folder}/{name}/**/*.parquet'
            where ({", ".join(fk.columns)}) not in (
                select ({", ".join(fk.parent.key)}) from '{folder}/{fk.parent.name}/*.parquet')
              and {" and ".join(f"{column} is not null" for column in fk.columns)}"""
        for name, table in RELATIONS.items()
        for fk in table.foreign_keys
    )
    return sum(
        count for (count,) in duckdb.sql(" union all ".join(count_queries)).fetchall()
    )


def test_delete_removes_rows_from_parquet_files(spark, database):
    keys_to_delete = {
        "train": "T2",
        "tickets": "1",
        "staff": "E1",
        "maintenance_shed": "H1",
    }
    for table, key in keys_to_delete.items():
        assert key in [row[0] for row in select(database, table)]
        database_delete(spark, database, table=table, keys=[key])
        assert key not in [row[0] for row in select(database, table)]
    assert select(database, "locomotive", "shed_id") == [(None,)] * 3
    assert orphans(database) == 0


def test_child_deleted_in_same_batch_does_not_block_parent_delete(spark, database):
    expected = [
        (1, "payment", "X1", None, None, None, "deleted"),
        (2, "tickets", "1", None, None, None, "deleted"),
        (3, "schedule", "T1", None, None, make.START, "deleted"),
        (4, "schedule", "T2", None, None, None, "invalid"),
        (5, "tickets", "1", "", None, None, "invalid"),
        (6, "Tickets", "1", None, None, None, "invalid"),
        (7, "locomotive", "L-T1", None, None, None, "blocked"),
        (8, "locomotive", "L-T9", None, None, None, "not_found"),
        (9, "payment", "X1", None, None, None, "deleted"),
        (10, "tickets", None, None, None, None, "invalid"),
    ]
    requests = spark.createDataFrame(
        [row[:-1] for row in expected] * 2, DELETE_REQUESTS.ddl
    )
    assert (
        sorted(collect_tuples(delete_request_run(spark, database, requests=requests)))
        == expected
    )
    assert select(database, "payment") == select(database, "passenger") == []
    assert select(database, "live_train_status", "report_id") == [(2,)]
    assert orphans(database) == 0


def test_append_loads_new_train_with_seats_crew_and_maintenance_record(
    spark, database, delivery
):
    driver = {"train_id": "T7", "driving_license_no": "K7"}
    folder = delivery(
        zones=[make.zone(), make.zone("Z2", zone_headquarters=None)],
        trains=[
            make.train("T1", coaches=[make.coach(total_seats=6)]),
            make.train("T7"),
            make.train("T8", base_fare=Decimal(-1)),
        ],
        staff=[
            make.employee("E0", phone="+999 E2"),
            make.employee("E7", driver=driver),
        ],
        maintenance_records=[make.record("M7", train_id="T7", maintenance_date=None)]
        * 2,
    )
    summary = collect_tuples(database_append(spark, folder, output_dir=database))
    counts = {row[0]: row[1:] for row in summary}
    # Row counts: before, unchanged, conflicting, missing, bad, orphaned, duplicate, loaded, after.
    assert counts["zone"] == (1, 1, 0, 1, 0, 0, 0, 0, 1)
    assert counts["train"] == (3, 1, 0, 0, 1, 0, 0, 1, 4)
    assert counts["coach"] == (2, 0, 1, 0, 0, 1, 0, 1, 3)
    assert counts["seat"] == (8, 4, 0, 0, 0, 6, 0, 4, 12)
    assert counts["staff"] == (2, 0, 0, 0, 0, 0, 1, 1, 3)
    assert counts["maintenance_staff"] == (2, 0, 0, 0, 0, 0, 0, 1, 3)
    assert "station" not in counts
    assert select(database, "driver") == [("E7", "T7", "K7")]
    assert orphans(database) == 0

    before = {name: select(database, name) for name in RELATIONS}
    rerun_summary = database_append(
        spark, folder, output_dir=database, now=datetime(2026, 6, 1)
    )
    assert rerun_summary.groupBy().sum("loaded", "conflicting").first() == (0, 1)
    assert {name: select(database, name) for name in RELATIONS} == before
    assert select(database, "staff_quarantine", "staff_id, outcome") == [
        ("E0", "duplicate_phone")
    ]
    assert select(database, "coach_quarantine", "train_id, outcome") == [
        ("T1", "conflicting"),
        ("T8", "unknown_train_id"),
    ]


def test_key_updates_cascade_or_are_rejected(spark, database):
    expected = [
        ("locomotive", "L-T1", "L1", "contested", 0),
        ("locomotive", "L-T2", "L1", "contested", 0),
        ("locomotive", "L-T3", "L3", "renamed", 1),
        ("maintenance_shed", "H1", "H9", "renamed", 3),
        ("station", "A", "Z", "unknown_row", 0),
        ("train", "T1", "T3", "key_taken", 0),
        ("train", "T2", "T8", "referenced", 0),
        ("train", "T3", "T9", "renamed", 1),
        ("train_class", "F1", "F" * 21, "too_long", 0),
        ("zone", "Z1", None, "missing_value", 0),
    ]
    renames = [row[:3] for row in expected] * 2
    assert (
        sorted(collect_tuples(key_update_cascade(spark, database, renames=renames)))
        == expected
    )
    assert select(database, "train", "train_id, loco_id")[1:] == [
        ("T2", "L-T2"),
        ("T9", "L3"),
    ]
    assert select(database, "maintenance_record", "train_id") == [("T2",), ("T9",)]
    assert len(select(database, "rename_quarantine")) == 7
    assert orphans(database) == 0


def test_partial_batch_preserves_existing_seats_and_staff(spark, database, delivery):
    orders = [{"ordered_at": None, "division_id": "D1", "station_id": "B"}]
    staff = [
        make.employee(staff_id, transfer_orders=orders) for staff_id in ("E2", "E9")
    ]
    folder = delivery(trains=[make.train("T9")], staff=staff)
    seats = select(database, "seat")
    seat_generation(spark, folder, output_dir=database)
    staff_transfer_merge(spark, folder, output_dir=database)
    assert select(database, "seat") == seats
    assert select(database, "staff", "staff_id, station_id") == [
        ("E1", "A"),
        ("E2", "B"),
    ]
    assert select(database, "transfer_order_quarantine", "outcome") == [
        ("unknown_staff",)
    ]


def test_timetable_and_seat_allocation_update_database_in_place(spark, database):
    date_range = {"first_day": date(2026, 4, 15), "last_day": date(2026, 4, 15)}
    timetable_generation(spark, database, output_dir=database, **date_range)
    waitlist_seat_allocation(spark, database, output_dir=database)
    assert select(database, "schedule", "train_id") == [("T1",), ("T2",), ("T3",)]
    assert select(database, "passenger", "passenger_id, seat_number") == [
        ("N1", "1"),
        ("N2", "2"),
    ]
    assert orphans(database) == 0


def test_timetable_is_idempotent_and_skips_ineligible_trains(
    spark, make_railway, output
):
    first_day = date(2026, 4, 15)
    last_day = date(2026, 4, 16)
    open_maintenance = {
        "maintenance_status": "In Progress",
        "maintenance_date": last_day,
    }
    folder = make_railway(
        **make.valid_tables(
            routes=[make.route(stops=OVERNIGHT_STOPS[::-1]), make.route("R2")],
            trains=[
                *map(make.train, ["T1", "T2"]),
                make.train("T3", route_id="R2"),
                make.train("T4", train_status="active"),
            ],
            schedules=[make.run()] * 2,
            maintenance_records=[make.record(train_id="T2", **open_maintenance)],
        )
    )

    def generate_timetable(source):
        date_range = {"first_day": first_day, "last_day": last_day}
        return sorted(
            collect_tuples(
                timetable_generation(spark, source, output_dir=output, **date_range)
            )
        )

    planned_runs = generate_timetable(folder)
    assert [row[2] for row in planned_runs] == [
        *("already_scheduled", "created", "created", "in_workshop"),
        *("bad_route", "bad_route", "not_active", "not_active"),
    ]
    departure_ts = datetime(2026, 4, 15, 23)
    arrival_ts = datetime(2026, 4, 16, 1)
    assert planned_runs[2][3:] == ("R1", "A", "B", departure_ts, 7200, arrival_ts)
    for source in (folder, OverlayRailway(spark, folder, output)):
        assert "created" not in [row[2] for row in generate_timetable(source)]
    assert len(select(output, "schedules")) == 3


def test_allocation_prioritizes_berth_preferences_among_admitted(
    spark, make_railway, output
):
    berth_prefs = {"2": "Lower", "3": None, "4": "Middle", "5": "Middle"}
    waitlist = [
        make.passenger(pnr, coach_code=None, berth_pref=pref)
        for pnr, pref in berth_prefs.items()
    ]
    tickets = [make.ticket("2", booking_ts=None), *map(make.ticket, "1345")]
    passengers = [make.passenger(), *waitlist] * 2
    folder = make_railway(**make.valid_tables(tickets=tickets, passengers=passengers))

    def allocate_seats(**options):
        result = waitlist_seat_allocation(spark, folder, output_dir=output, **options)
        return sorted(
            collect_tuples(result, "queue_position", "pnr", "seat_number", "outcome")
        )

    assert allocate_seats(runs=[("T2", make.START)]) == []
    assert allocate_seats() == [
        (1, "3", "3", "other_berth"),
        (2, "4", "2", "preferred"),
        (3, "5", "4", "other_berth"),
        (4, "2", None, "waiting"),
    ]
    assert allocate_seats() == [(1, "2", None, "waiting")]
    seats = select(output, "passengers", "pnr, coach_code || seat_number")
    assert seats == list(zip("12345", ["C11", None, "C13", "C12", "C14"]))
