"""Tests for the detail records written by the integrity audits."""

from decimal import Decimal

from railmill.audits import integrity
from railmill.sources.store import TableStore
from tests import builders as make
from tests.support import collect_tuples


def test_key_audit_distinguishes_exact_duplicates_from_conflicts(
    spark, make_railway, output
):
    payments = [
        *[make.payment("X1")] * 3,
        make.payment("X2"),
        make.payment("X2", amount=None),
    ]
    input_dir = make_railway(
        **make.valid_tables(payments=payments, passengers=[make.passenger()] * 2)
    )
    summary = collect_tuples(integrity.key_audit(spark, input_dir, output_dir=output))
    assert len(summary) == 15
    assert sorted(row for row in summary if row[1]) == [
        ("passengers.key", 1, 1, 0),
        ("payments.transaction_id", 2, 3, 1),
    ]
    assert sorted(
        collect_tuples(TableStore(spark, output).read(integrity.DUPLICATE_KEYS))
    ) == [
        ("passengers.key", '{"passenger_id":"N1","pnr":"1"}', 2, False),
        ("payments.transaction_id", "X1", 3, False),
        ("payments.transaction_id", "X2", 2, True),
    ]


def test_reference_audit_records_orphan_row_key_and_unmatched_value(
    spark, make_railway, output
):
    tables = make.valid_tables(
        tickets=[make.ticket(user_id="u1")] * 2,
        maintenance_records=[make.record(staff_ids=["E1", "E9", "E9", None])],
    )
    integrity.reference_audit(spark, make_railway(**tables), output_dir=output)
    assert sorted(
        collect_tuples(TableStore(spark, output).read(integrity.ORPHANS))
    ) == [
        ("maintenance_records.staff_ids", '{"maintenance_id":"M1"}', "E9", 1),
        ("tickets.user_id", '{"pnr":"1"}', "u1", 1),
    ]


def test_check_audit_records_row_key_and_invalid_value(spark, make_railway, output):
    tables = make.valid_tables(
        payments=[make.payment(amount=Decimal("-0.01"))] * 2,
        trains=[make.train(coaches=[make.coach("C1", seats) for seats in (-1, -1, 0)])],
    )
    integrity.check_audit(spark, make_railway(**tables), output_dir=output)
    assert sorted(
        collect_tuples(TableStore(spark, output).read(integrity.VIOLATIONS))
    ) == [
        ("payments.amount", '{"transaction_id":"X1"}', "-0.01", 1),
        ("trains.coaches.total_seats", '{"train_id":"T1"}', "-1", 2),
    ]
