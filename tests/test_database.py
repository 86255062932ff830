"""Tests for normalised database builds, validation, export, import, queries and updates."""

import shutil
from datetime import date, datetime
from pathlib import Path

import duckdb
import pytest

from railmill.changes.bulk_booking import booking_ingest
from railmill.changes.cascades import database_delete
from railmill.changes.deletions import ticket_purge_cascade
from railmill.changes.loads import refund_ingest, schedule_load
from railmill.changes.transfers import staff_transfer_merge
from railmill.clock import DEFAULT_NOW
from railmill.database import catalog
from railmill.database.exports import read_export
from railmill.database.folding import DatabaseRailway
from railmill.database.views import create_views
from railmill.jobs import all_jobs
from railmill.plans import database
from railmill.sources.schemas import SchemaMismatchError
from railmill.sources.store import TableStore
from railmill.specification import load_specification_sql
from railmill.streaming.live_status import stream_live_status_upsert
from tests import builders as make
from tests.support import (
    assert_matches_sql,
    sort_rows,
    select,
    collect_tuples,
    write_tables,
)

JOBS = all_jobs()


def make_valid_and_invalid_tables():
    """Build raw tables with a mix of valid and invalid rows.

    Invalid rows include a shed with negative capacity, its train and all their dependent rows.
    """
    return make.valid_tables(
        stations=[make.station("A"), make.station("B", zone_name="Another name")],
        routes=[
            make.route(
                stops=[
                    make.stop(station_id, n, 9 * n)
                    for n, station_id in enumerate("ABA", 1)
                ]
            )
        ],
        trains=[
            make.train("T1"),
            make.train("T2", shed=make.shed("H2", capacity=-1)),
            make.train("T3"),
        ],
        staff=[
            make.employee("E1", checker={"station_id": "A"}),
            make.employee("E2", driver={"train_id": "T2", "driving_license_no": "K1"}),
            make.employee(
                "E3",
                phone="+999 E1",
                guard={"train_id": "T1", "security_clearance": "Basic"},
            ),
        ],
        registered_users=[make.user("U0", dob=None, phone="+999 U1"), make.user("U1")],
        schedules=[make.run("T1"), make.run("T2"), make.run("T3")] * 2,
        tickets=[
            make.ticket("1", booking_ts=None),
            make.ticket("2", schedule_train_id="T2"),
        ],
        payments=[make.payment("X1"), make.payment("X2")],
        passengers=[
            make.passenger("1"),
            make.passenger("1", "N2", seat_number="5"),
            make.passenger("2", train_id="T2"),
        ],
        ticket_refunds=[
            make.refund("V1", refund_date=None),
            make.refund("V2", pnr="2"),
        ],
        maintenance_records=[
            make.record("M1", train_id="T3"),
            make.record("M2", train_id="T2"),
        ],
        live_train_status=[
            make.report(1, delay_minutes=7),
            make.report(2, delay_minutes=None),
            make.report(3, delay_minutes=-1),
            make.report(4, schedule_train_id="T3"),
        ],
    )


@pytest.fixture(scope="module")
def raw(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("raw"), make_valid_and_invalid_tables())


@pytest.fixture(scope="module")
def built(spark, raw, tmp_path_factory):
    db_dir = tmp_path_factory.mktemp("built")
    database.database_build(spark, raw, output_dir=db_dir)
    return db_dir


@pytest.fixture
def changeable(built, output):
    return shutil.copytree(built, output)


@pytest.fixture(scope="module")
def validated(spark, sample, tmp_path_factory):
    db_dir = tmp_path_factory.mktemp("validated")
    counts_df = database.constrained_database_load(
        spark, sample, output_dir=db_dir, registers=True
    )
    return db_dir, sorted(collect_tuples(counts_df))


def test_build_keeps_first_attributes_and_latest_status_and_fills_defaults(built):
    assert select(built, "zone", "zone_id, zone_name") == [("Z1", "Zone 1")]
    assert select(built, "route_station", "station_id, visiting_order") == [
        ("A", 1),
        ("B", 2),
    ]
    assert select(built, "live_train_status", "report_id, delay_minutes") == [
        (3, -1),
        (4, 0),
    ]
    assert ("1", DEFAULT_NOW) in select(built, "tickets", "pnr, booking_ts")
    assert ("V1", DEFAULT_NOW.date()) in select(
        built, "ticket_refund", "refund_id, refund_date"
    )


def test_build_writes_nothing_on_schema_mismatch(spark, make_railway, output):
    input_dir = make_railway()
    (tickets_path,) = Path(input_dir, "tickets.parquet").iterdir()
    duckdb.connect().execute(f"copy (select 1 as pnr) to '{tickets_path}'")
    with pytest.raises(SchemaMismatchError, match="tickets differs in pnr"):
        database.database_build(spark, input_dir, output_dir=output)
    assert not Path(output).exists()


def test_interrupted_build_resumes_with_missing_tables(
    spark, raw, built, output, monkeypatch
):
    written_tables = []
    original_write_table = database.write_table

    def fail_once_on_trains(table, df, path):
        original_write_table(table, df, path)
        written_tables.append(table)
        if written_tables.count(catalog.TRAIN) == 1 and table is catalog.TRAIN:
            raise OSError("stopped halfway")

    monkeypatch.setattr(database, "write_table", fail_once_on_trains)
    with pytest.raises(OSError, match="stopped halfway"):
        database.database_build(spark, raw, output_dir=output)
    store = TableStore(spark, output)
    assert catalog.LOCOMOTIVE in store
    assert catalog.TRAIN not in store and catalog.COACH not in store

    database.database_build(spark, raw, output_dir=output)
    assert sorted(table.name for table in written_tables) == sorted(
        [*catalog.RELATIONS, "train"]
    )
    assert all(
        select(output, name) == select(built, name) for name in catalog.RELATIONS
    )
    with pytest.raises(ValueError, match="use another folder"):
        database.database_build(spark, raw, output_dir=output, now=datetime(2026, 6, 1))


def test_quarantine_cascades_to_dependent_rows(spark, raw, output):
    database.constrained_database_load(spark, raw, output_dir=output)
    quarantine_dir = Path(output, "quarantine")
    assert {
        name: select(quarantine_dir, name, f"{table.key[-1]}, outcome")
        for name, table in catalog.RELATIONS.items()
        if any((quarantine_dir / name).glob("outcome=*"))
    } == {
        "zone": [("Z1", "duplicate_key")],
        "route_station": [("A", "duplicate_key")],
        "maintenance_shed": [("H2", "out_of_range_capacity")],
        "locomotive": [("L-T2", "unknown_shed_id")],
        "train": [("T2", "unknown_loco_id")],
        "coach": [("C1", "unknown_train_id")],
        "staff": [("E3", "duplicate_phone")],
        "driver": [("E2", "unknown_train_id")],
        "guard": [("E3", "unknown_staff_id")],
        "maintenance_record": [("M2", "unknown_train_id")],
        "maintenance_staff": [("M2", "unknown_maintenance_id")],
        "schedule": [(make.START, "unknown_train_id")],
        "live_train_status": [("A", "out_of_range_delay_minutes")],
        "registered_user": [("U0", "missing_dob")],
        "tickets": [("2", "unknown_schedule")],
        "passenger": [("1", "unknown_seat"), ("2", "unknown_pnr")],
        "ticket_refund": [("V2", "unknown_pnr")],
    }
    assert select(quarantine_dir, "registered_user", "password_hash") == [(None,)]
    assert select(output, "live_train_status", "report_id, delay_minutes") == [
        (2, 0),
        (4, 0),
    ]


def test_loaded_rows_satisfy_equivalent_sql_constraints(validated):
    db_dir, counts = validated
    connection = duckdb.connect()
    for table in catalog.RELATIONS.values():
        clauses = [
            table.ddl.replace("_ntz", ""),
            f"primary key ({', '.join(table.key)})",
        ]
        for name, field in table.fields.items():
            clauses += [f"check ({name} is not null)"] * field.required
            clauses += [f"unique ({name})"] * field.unique
            clauses += [f"check (length({name}) <= {field.max_length})"] * bool(
                field.max_length
            )
            clauses += [f"check ({name} >= {field.at_least})"] * (
                field.at_least is not None
            )
            clauses += [f"check ({name} > {field.above})"] * (field.above is not None)
        for fk in table.foreign_keys:
            clauses.append(
                f"foreign key ({', '.join(fk.columns)}) references {fk.parent.name}"
            )
        connection.execute(f"create table {table.name} ({', '.join(clauses)})")
        files = f"{db_dir}/{table.name}/**/*.parquet"
        insert_result = connection.execute(
            f"insert into {table.name} select {', '.join(table.columns)} from '{files}'"
        )
        assert (table.name, *insert_result.fetchall()[0]) in [
            row[:2] for row in counts if row[1] > 0
        ]


def test_valid_database_export_import_round_trip(spark, validated, tmp_path, output):
    db_dir, counts = validated
    database.database_export(spark, str(db_dir), output_dir=tmp_path / "csv")
    import_counts_df = database.database_import(
        spark, str(tmp_path / "csv"), output_dir=output
    )
    assert sorted(collect_tuples(import_counts_df)) == [
        (name, loaded, 0) for name, loaded, _ in counts
    ]
    assert all(
        select(output, name) == select(db_dir, name) for name in catalog.RELATIONS
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_export_supports_sql_formats_column_aliases_and_defaults(
    spark, tmp_path, line_end
):
    def parse_csv(table, *lines):
        path = tmp_path / f"{table.name}.csv"
        path.write_bytes("".join(line + line_end for line in lines).encode())
        return collect_tuples(read_export(spark, str(path), table))

    assert parse_csv(
        catalog.STATION,
        "is_junction,station_id,division_id,station_name,state,city",
        't,A,D,"N\nN",S,C',
    ) == [("A", "D", "N\nN", "S", "C", True, None)]
    assert parse_csv(
        catalog.ROUTE_STATION,
        "route_id,station_id,visiting_order,arrival_time,departure_time,distance_from_source",
        "R,A,1,,16:30:00,0.00",
        "R,B,second,17:00:00,,9",
    ) == [
        ("R", "A", 1, None, 59400, 0, 0, None),
        ("R", "B", None, 61200, None, 0, 9, "R,B,second,17:00:00,,9"),
    ]
    # The account is synthetic test data.
    assert parse_csv(
        catalog.REGISTERED_USER,
        "user_id,name,email,password,dob,address,phone",
        "U,N,hash,1980-01-01",
    ) == [("U", *[None] * 6, "")]
    with pytest.raises(SchemaMismatchError, match="zone has no column colour"):
        parse_csv(catalog.ZONE, "zone_id,colour")
    with pytest.raises(SchemaMismatchError, match="zone lacks zone_headquarters"):
        parse_csv(catalog.ZONE, "zone_id,zone_name")


def test_import_enforces_constraints_and_preserves_malformed_lines(
    spark, tmp_path, output
):
    csv_lines = {
        "zone": ["Z1,North,Here", "Z2,South,", "Z3,East,There,too much"],
        "division": ["D1,Z1,Hills,Here", "D2,Z1,Coast,"],
        "department": ["P1,Works,,"],
        "station": ["A,D1,Alpha,State,City,"],
        "route": ["R1,Loop,9"],
        "locomotive": ["L1,E,"],
        "train_class": ["F1,Plain,1"],
        "train": ["T1,R1,L1,F1,Slow,Local,Active,0,1"],
        "schedule": ["T1,2026-04-15 08:00:00,R1,A,A,,"],
        "live_train_status": ["T1,2026-04-15 08:00:00,A,1,,,,Punctual"],
    }
    for name, table in catalog.RELATIONS.items():
        text = "\r\n".join([",".join(table.columns), *csv_lines.get(name, []), ""])
        (tmp_path / f"{name}.csv").write_bytes(text.encode())
    database.database_import(spark, str(tmp_path), output_dir=output)

    reject_reasons = [
        select(output, f"quarantine/{name}", "outcome") for name in list(csv_lines)[:3]
    ]
    assert reject_reasons == [
        [("malformed",), ("missing_zone_headquarters",)],
        [("missing_division_headquarters",)],
        [("missing_head_officer_title",)],
    ]
    assert collect_tuples(spark.read.text(f"{output}/quarantine/zone.lines")) == [
        (csv_lines["zone"][2],)
    ]
    assert select(output, "live_train_status", "delay_minutes, reported_time") == [
        (0, DEFAULT_NOW)
    ]


def test_database_reports_match_reference_sql_on_raw_tables(spark, sample, output):
    database.database_build(spark, sample, output_dir=output)
    railway = DatabaseRailway(spark, output)
    railway.verify()
    for name in (
        "pnr_details",
        "seat_availability",
        "trains_via_station",
        "train_crew",
        "station_ticket_checkers",
        "department_salaries",
        "maintenance_crews",
        "shed_inventory",
        "route_delays",
        "net_revenue_rollup",
    ):
        assert_matches_sql(
            JOBS[name](spark, railway), sample, load_specification_sql(JOBS[name])
        )


def test_views_are_queryable_and_exclude_passwords(spark, built):
    session = spark.newSession()
    create_views(session, built, export_names=True)
    bookings_sql = "select name, count(*) from tickets join registered_user using (user_id) group by all"
    assert collect_tuples(session.sql(bookings_sql)) == [("User U1", 2)]
    assert not any(
        "password" in column for column in session.table("registered_user").columns
    )


def test_delete_applies_cascade_restrict_and_set_null_actions(spark, changeable):
    def delete_rows(table_name, *keys):
        effects = collect_tuples(
            database_delete(spark, changeable, table=table_name, keys=keys)
        )
        return {(name, effect): count for name, effect, count in effects if count}

    def run_report(name, *columns):
        return sort_rows(
            collect_tuples(
                JOBS[name](spark, DatabaseRailway(spark, changeable)), *columns
            )
        )

    assert delete_rows("train", "T2", "T3", "T9") == {
        ("train", "kept"): 1,
        ("driver", "blocking"): 1,
        ("tickets", "blocking"): 1,
        ("passenger", "blocking"): 1,
        ("train", "deleted"): 1,
        ("coach", "deleted"): 1,
        ("seat", "deleted"): 4,
        ("schedule", "deleted"): 1,
        ("live_train_status", "deleted"): 1,
        ("maintenance_record", "deleted"): 1,
        ("maintenance_staff", "deleted"): 1,
    }
    assert run_report("coach_composition", "train_id") == [("T1",), ("T2",)]
    assert run_report("top_delayed_stations", "reports") == [(1,)]

    assert delete_rows("maintenance_shed", "H1") == {
        ("maintenance_shed", "deleted"): 1,
        ("locomotive", "detached"): 2,
    }
    shed_by_loco = dict(run_report("locomotive_service_age", "loco_id", "shed_name"))
    assert shed_by_loco == {"L-T1": None, "L-T2": "Shed H2", "L-T3": None}


def test_parents_without_children_appear_in_reports(spark, changeable):
    new_rows = {
        catalog.DIVISION: [("D2", "Z1", "Division 2", None)],
        catalog.DEPARTMENT: [("P2", "Research", None, None)],
        catalog.MAINTENANCE_SHED: [
            (shed_id, "D1", "New", "Diesel", 4, False) for shed_id in ("H8", "H9")
        ],
    }
    TableStore(spark, changeable).commit(
        append={
            table: spark.createDataFrame(rows, table.ddl)
            for table, rows in new_rows.items()
        }
    )
    railway = DatabaseRailway(spark, changeable)
    expected = {
        "division_staffing": {("D2", "Division 2", "Zone 1", 0, None)},
        "department_salaries": {("P2", "Research", 0, None, None, None, None, 0)},
        "shed_locomotives": {
            (None, shed_id, "New", "Diesel", None) for shed_id in ("H8", "H9")
        },
        "shed_inventory": {
            (shed_id, "New", "Diesel", 4, 0, 4, 0) for shed_id in ("H8", "H9")
        },
        "inactive_locomotives_by_zone": {("Z1", "Zone 1", 3, 0, 0)},
    }
    for name, rows in expected.items():
        assert rows <= set(collect_tuples(JOBS[name](spark, railway))), name


def test_database_accepts_transfer_merge_but_rejects_raw_purge(spark, raw, changeable):
    orders_df = spark.sql(
        """select 'E1' staff_id, 1 order_no, timestamp_ntz '2026-05-01' ordered_at,
                  'D1' division_id, 'B' station_id"""
    )
    railway = DatabaseRailway(spark, changeable)
    staff_transfer_merge(spark, railway, output_dir=changeable, orders=orders_df)
    postings_df = JOBS["staff_postings"](
        spark, DatabaseRailway(spark, changeable), staff=["E1", "E2"]
    )
    assert dict(collect_tuples(postings_df, "staff_id", "city")) == {
        "E1": "City B",
        "E2": "City A",
    }
    with pytest.raises(ValueError, match="holds a database"):
        ticket_purge_cascade(spark, raw, output_dir=changeable)


def test_batch_and_streaming_loads_validate_against_and_update_database(
    spark, changeable, make_railway
):
    # U9, T9 and ticket 4 are in the input batch but are never loaded into the database.
    later_start_ts = datetime(2026, 6, 1)
    batch_dir = make_railway(
        registered_users=[make.user("U9")],
        trains=[make.train("T9")],
        schedules=[
            make.run("T1", later_start_ts),
            make.run("T2", destination_station_id="A"),
            make.run("T9"),
        ],
        tickets=[
            make.ticket("3", schedule_starting_ts=later_start_ts),
            make.ticket("4", user_id="U9"),
        ],
        payments=[make.payment("X3"), make.payment("X4")],
        passengers=[make.passenger("3")],
        ticket_refunds=[
            make.refund("V1"),
            make.refund("V3", pnr="3"),
            make.refund("V4", pnr="4"),
        ],
        live_train_status=[
            make.report(9, delay_minutes=12),
            make.report(8, schedule_train_id="T9"),
        ],
    )

    def run_load(job, key_column):
        return dict(
            collect_tuples(
                job(spark, batch_dir, output_dir=changeable), key_column, "outcome"
            )
        )

    assert run_load(schedule_load, "train_id") == {
        "T1": "loaded",
        "T2": "duplicate_key",
        "T9": "unknown_train",
    }
    assert run_load(booking_ingest, "pnr") == {"3": "accepted", "4": "unknown_user"}
    assert run_load(refund_ingest, "pnr") == {
        "1": "duplicate_key",
        "3": "accepted",
        "4": "unknown_pnr",
    }
    assert ("V1", "duplicate_key") in select(
        changeable, "ticket_refund_quarantine", "#1, outcome"
    )
    stream_live_status_upsert(spark, batch_dir, output_dir=changeable)
    railway = DatabaseRailway(spark, changeable)
    assert sorted(collect_tuples(railway.rows("ticket_refunds", "refund_date"))) == [
        ("V1", DEFAULT_NOW.date()),
        ("V2", date(2026, 4, 2)),
        ("V3", date(2026, 4, 2)),
    ]
    assert sorted(
        collect_tuples(railway.rows("live_train_status", "delay_minutes"))
    ) == [(4, 0), (9, 12)]
