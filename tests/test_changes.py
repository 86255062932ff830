"""Tests for the output and idempotency of the bulk change jobs."""

from datetime import datetime
from itertools import permutations
from pathlib import Path

import pytest

from railmill.changes.account_files import user_account_load
from railmill.changes.bulk_booking import booking_ingest
from railmill.changes.deletions import (
    shed_closure,
    ticket_purge_cascade,
    train_delete_cascade,
)
from railmill.changes.loads import refund_ingest, schedule_load, seat_generation
from railmill.changes.transfers import REJECTED_ORDERS, staff_transfer_merge
from railmill.clock import DEFAULT_NOW
from railmill.database import catalog
from railmill.sources import schemas, store
from railmill.sources.changed import OverlayRailway
from railmill.sources.railway import open_railway
from railmill.sources.store import TableStore
from tests import builders as make
from tests.support import sort_rows, collect_tuples

BOOKING_TABLES = (catalog.PAYMENT, catalog.TICKETS, catalog.PASSENGER)


@pytest.fixture
def stored(spark, output):
    """Return a function that reads the given columns of an output table as sorted tuples."""
    return lambda table, *columns: sort_rows(
        collect_tuples(TableStore(spark, output).read(table), *columns)
    )


def test_seat_generation_follows_coach_layout_and_is_idempotent(
    spark, make_railway, output, stored
):
    coaches = [
        make.coach("E1", 5, "Exec Class"),
        make.coach("E1", 9),
        make.coach("G1", 0),
    ]
    input_dir = make_railway(trains=[make.train(coaches=coaches)])
    for _ in range(2):
        seat_generation(spark, input_dir, output_dir=output)
    assert stored(catalog.SEAT, "seat_number", "berth_type") == list(
        zip("12345", ["Window", "Aisle", "Aisle", "Window", "Window"])
    )


@pytest.mark.parametrize(
    ("job", "table", "passing"),
    [
        (schedule_load, catalog.SCHEDULE, "loaded"),
        (refund_ingest, catalog.TICKET_REFUND, "accepted"),
    ],
    ids=["runs", "refunds"],
)
def test_feed_load_is_idempotent(spark, awkward, output, stored, job, table, passing):
    job(spark, awkward, output_dir=output)
    results = collect_tuples(
        job(spark, awkward, output_dir=output), *table.columns, "outcome"
    )
    assert stored(table) == sort_rows(row[:-1] for row in results if row[-1] == passing)
    assert stored(table.quarantine) == sort_rows(
        row for row in results if row[-1] != passing
    )


def test_booking_ingest_is_atomic_idempotent_and_incremental(
    spark, make_railway, output, stored, monkeypatch
):
    first_batch_dir = make_railway(
        **make.valid_tables(
            tickets=[make.ticket("1"), make.ticket("2", booking_ts=None)],
            payments=[
                make.payment(payment_time=None),
                make.payment("X2"),
                make.payment("X9"),
            ],
            passengers=[
                make.passenger("1"),
                make.passenger("2", "N1", seat_number="2"),
                make.passenger("2", "N2", seat_number="1"),
                make.passenger("9"),
            ],
        )
    )
    original_write_table = store.write_table

    def fail_on_passengers(table, df, path):
        if table is catalog.PASSENGER:
            raise OSError("stopped halfway")
        original_write_table(table, df, path)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="stopped halfway"
    ):
        patch.setattr(store, "write_table", fail_on_passengers)
        booking_ingest(spark, first_batch_dir, output_dir=output)
    assert [stored(table) for table in BOOKING_TABLES] == [[], [], []]

    for _ in range(2):
        assert sorted(
            collect_tuples(booking_ingest(spark, first_batch_dir, output_dir=output))
        ) == [
            ("1", make.ticket()["booking_ts"], 1, "accepted"),
            ("2", DEFAULT_NOW, 0, "seat_taken"),
        ]
    assert stored(catalog.PAYMENT, "transaction_id", "payment_time") == [
        ("X1", DEFAULT_NOW)
    ]
    assert (
        stored(catalog.TICKETS, "pnr") == stored(catalog.PASSENGER, "pnr") == [("1",)]
    )
    assert stored(catalog.TICKETS.quarantine, "pnr", "outcome") == [("2", "seat_taken")]
    assert stored(catalog.PAYMENT.quarantine, "transaction_id", "outcome") == [
        ("X2", "seat_taken"),
        ("X9", "no_ticket"),
    ]
    assert stored(catalog.PASSENGER.quarantine, "pnr", "outcome") == [
        ("2", "seat_taken"),
        ("2", "seat_taken"),
        ("9", "no_ticket"),
    ]

    earlier_ts = datetime(2026, 1, 1)
    second_batch_dir = make_railway(
        **make.valid_tables(
            tickets=[
                make.ticket("1"),
                make.ticket("3", booking_ts=earlier_ts),
                make.ticket("4", booking_ts=earlier_ts, transaction_id="X1"),
                make.ticket("5"),
            ],
            payments=[make.payment("X1"), make.payment("X3"), make.payment("X5")],
            passengers=[make.passenger("3"), make.passenger("5", seat_number="2")],
        )
    )
    outcomes = dict(
        collect_tuples(
            booking_ingest(spark, second_batch_dir, output_dir=output), "pnr", "outcome"
        )
    )
    assert outcomes == {
        "1": "accepted",
        "3": "seat_taken",
        "4": "payment_reused",
        "5": "accepted",
    }
    assert stored(catalog.PASSENGER, "pnr", "seat_number") == [("1", "1"), ("5", "2")]
    assert stored(catalog.PAYMENT, "transaction_id") == [("X1",), ("X5",)]


def test_booking_ingest_handles_out_of_order_records(
    spark, make_railway, output, stored
):
    batches = [{"payments": [], "tickets": [], "passengers": []} for _ in range(3)]
    for pnr, (payment_batch, ticket_batch, passenger_batch) in zip(
        "123456", permutations(batches), strict=True
    ):
        payment_batch["payments"].append(make.payment(f"X{pnr}"))
        ticket_batch["tickets"].append(make.ticket(pnr))
        passenger_batch["passengers"].append(make.passenger(pnr, seat_number=pnr))
    for batch in batches:
        tables = make.valid_tables(
            trains=[make.train(coaches=[make.coach("C1", 6)])], **batch
        )
        booking_ingest(spark, make_railway(**tables), output_dir=output)
    assert [len(stored(table)) for table in BOOKING_TABLES] == [6, 6, 6]
    assert [stored(table.quarantine) for table in BOOKING_TABLES] == [[], [], []]


def test_stored_bookings_are_immutable_and_late_passenger_records_are_validated(
    spark, make_railway, output, stored
):
    first_batch = {
        "tickets": [*map(make.ticket, "12")],
        "payments": [*map(make.payment, ["X1", "X2"])],
    }
    booking_ingest(
        spark, make_railway(**make.valid_tables(**first_batch)), output_dir=output
    )
    second_batch = make.valid_tables(
        tickets=[make.ticket("1", passenger_count=5)], passengers=[make.passenger("2")]
    )
    outcomes_df = booking_ingest(spark, make_railway(**second_batch), output_dir=output)
    assert collect_tuples(outcomes_df, "pnr", "outcome") == [("1", "duplicate_key")]
    assert stored(catalog.TICKETS, "passenger_count") == [(1,), (1,)]
    assert stored(catalog.PASSENGER.quarantine, "pnr", "outcome") == [
        ("2", "seat_taken")
    ]


def test_account_load_validates_rows_without_leaking_password_hashes(
    spark, tmp_path, output, stored
):
    # The accounts and their password hashes are synthetic test data.
    header = "user_id,user_name,email,password_hash,dob,address,phone\n"
    (tmp_path / "first.csv").write_text(
        header
        + 'U2,Ada,a@post.example,hash-kept,1980-01-01,"",1\n' * 2
        + "U3,Bo,a@post.example,hash-refused,1980-01-01,Road,3\n"
        + "U4,Cy,c@post.example,hash-refused,1980-01-01,,4\n"
        + "U5,Di,d@post.example,hash-refused,1980-01-01,Road,4\n"
        + f"U6,Ed,e@post.example,hash-refused,1980-01-01,Road,{'6' * 21}\n"
        + "U7,Flo,hash-refused,1980-01-01,Road,7\n"
        + "U8,Gus,g@post.example,hash-refused,yesterday,Road,8\n"
    )
    (tmp_path / "second.csv").write_text(
        header
        + "U1,Hal,a@post.example,hash-refused,1980-01-01,Road,9\n"
        + "U2,Ida,i@post.example,hash-refused,1980-01-01,Road,10\n"
    )

    def load_accounts(filename):
        result_df = user_account_load(
            spark, str(tmp_path / filename), output_dir=output
        )
        assert "hash-" not in str(collect_tuples(result_df))
        return sorted(collect_tuples(result_df, "user_id", "outcome"))

    first_rejects = [
        ("U3", "duplicate_email"),
        ("U4", "missing_value"),
        ("U5", "duplicate_phone"),
        ("U6", "too_long"),
        ("U7", "malformed"),
        ("U8", "malformed"),
    ]
    assert (
        load_accounts("first.csv")
        == load_accounts("first.csv")
        == [("U2", "loaded"), *first_rejects]
    )
    second_rejects = [("U1", "duplicate_email"), ("U2", "duplicate_id")]
    assert load_accounts("second.csv") == second_rejects
    users = stored(catalog.REGISTERED_USER, "user_id", "password_hash", "address")
    assert users == [("U2", "hash-kept", "")]
    assert stored(catalog.REGISTERED_USER.quarantine, "user_id", "outcome") == [
        *second_rejects,
        *first_rejects,
    ]
    quarantine_files = map(str, Path(output).glob("*quarantine/*.parquet"))
    assert "hash-" not in str(collect_tuples(spark.read.parquet(*quarantine_files)))


def test_transfer_merge_updates_only_posting_columns_and_is_idempotent(
    spark, awkward, output, stored
):
    railway = open_railway(spark, awkward)
    result = sort_rows(
        collect_tuples(staff_transfer_merge(spark, awkward, output_dir=output))
    )
    posting_columns = ("zone_id", "division_id", "station_id")
    unchanged_df = railway.rows("staff").drop(*posting_columns)
    assert stored(schemas.STAFF, "staff_id", *posting_columns) == [
        row[:4] for row in result
    ]
    assert stored(schemas.STAFF, *unchanged_df.columns) == sort_rows(
        collect_tuples(unchanged_df)
    )

    before_rerun = stored(schemas.STAFF)
    staff_transfer_merge(
        spark, OverlayRailway(spark, awkward, output), output_dir=output
    )
    assert stored(schemas.STAFF) == before_rerun
    assert len(stored(REJECTED_ORDERS)) == sum(row[-1] for row in result) > 0


def test_transfer_merge_accepts_orders_dataframe(spark, make_railway, output, stored):
    stations = [make.station("A"), make.station("B", division_id="D2", zone_id="Z2")]
    input_dir = make_railway(
        stations=stations, staff=[make.employee("E1"), make.employee("E2")]
    )
    orders_df = spark.createDataFrame(
        [("E1", 1, None, "D2", "B"), ("E9", 1, None, "D2", "B")],
        "staff_id string, order_no int, ordered_at timestamp_ntz, "
        "division_id string, station_id string",
    )
    postings_df = staff_transfer_merge(
        spark, input_dir, output_dir=output, orders=orders_df
    )
    assert sorted(collect_tuples(postings_df)) == [
        ("E1", "Z2", "D2", "B", True, 0),
        ("E2", "Z1", "D1", "A", False, 0),
    ]
    assert stored(REJECTED_ORDERS, "staff_id", "outcome") == [("E9", "unknown_staff")]


def test_deletes_only_withdrawn_trains_without_blocking_references(
    spark, make_railway, output, stored
):
    withdrawn_ids = ["Booked", "Free", "Guarded", "Ridden"]
    train_ids = ["Active", *withdrawn_ids]
    unscheduled_ts = datetime(2026, 1, 1)
    input_dir = make_railway(
        trains=[
            make.train("Active"),
            *(
                make.train(train_id, train_status="Withdrawn")
                for train_id in withdrawn_ids
            ),
        ],
        schedules=[make.run(train_id) for train_id in train_ids] * 2,
        tickets=[
            make.ticket("1", schedule_train_id="Booked"),
            make.ticket(
                "2", schedule_train_id="Free", schedule_starting_ts=unscheduled_ts
            ),
        ],
        passengers=[make.passenger(train_id="Ridden")],
        staff=[make.employee(guard={"train_id": "Guarded"})],
        maintenance_records=[
            make.record(train_id, train_id=train_id) for train_id in train_ids
        ],
        live_train_status=[
            make.report(1, schedule_train_id="Free"),
            make.report(
                2, schedule_train_id="Free", schedule_starting_ts=unscheduled_ts
            ),
            make.report(3, schedule_train_id="Booked"),
        ],
    )
    assert sorted(
        collect_tuples(train_delete_cascade(spark, input_dir, output_dir=output))
    ) == [
        ("Booked", True, 0, 0, 0, 0, 0, 0),
        ("Free", False, 1, 1, 1, 4, 1, 1),
        ("Guarded", True, 0, 0, 0, 0, 0, 0),
        ("Ridden", True, 0, 0, 0, 0, 0, 0),
    ]
    for table in (schemas.TRAINS, schemas.SCHEDULES, schemas.MAINTENANCE_RECORDS):
        assert {train_id for (train_id,) in stored(table, "train_id")} == set(
            train_ids
        ) - {"Free"}
    assert stored(schemas.LIVE_TRAIN_STATUS, "report_id") == [(2,), (3,)]


def test_ticket_purge_is_idempotent(spark, awkward, output):
    first_summary = ticket_purge_cascade(spark, awkward, output_dir=output).collect()
    purged_railway = OverlayRailway(spark, awkward, output)
    assert sorted(
        collect_tuples(ticket_purge_cascade(spark, purged_railway))
    ) == sorted(
        (row.table_name, row.rows_kept, 0, row.rows_kept) for row in first_summary
    )


def test_shed_closure_keeps_locomotives_and_nulls_shed_id(
    spark, make_railway, output, stored
):
    trains = [
        make.train("T1"),
        make.train("T2", shed=make.shed("H2")),
        make.train("T3", shed=None),
    ]
    result_df = shed_closure(
        spark, make_railway(trains=trains), sheds=["H1", "H9"], output_dir=output
    )
    assert sorted(collect_tuples(result_df)) == [
        ("T1", "L-T1", "H1", None, True),
        ("T2", "L-T2", "H2", "H2", False),
        ("T3", "L-T3", None, None, False),
    ]
    assert stored(catalog.MAINTENANCE_SHED, "shed_id") == [("H2",)]
    shed_by_loco = dict(stored(catalog.LOCOMOTIVE, "loco_id", "shed_id"))
    assert shed_by_loco == {"L-T1": None, "L-T2": "H2", "L-T3": None}
