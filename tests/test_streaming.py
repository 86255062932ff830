"""Check that streaming results are independent of input order, batching, restarts and replays."""

from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from railmill.database.catalog import LIVE_TRAIN_STATUS
from railmill.sources.store import TableStore
from railmill.specification import load_specification_sql
from railmill.streaming.booking_bursts import stream_booking_bursts
from railmill.streaming.closed_hours import stream_closed_delay_hours
from railmill.streaming.live_status import (
    stream_live_status_upsert,
    stream_train_positions,
)
from railmill.streaming.payment_matching import stream_payment_matching
from railmill.streaming.station_delays import (
    HOURLY_DELAYS,
    LATE_REPORTS,
    stream_station_delays,
)
from tests import builders as make
from tests.awkward import generate_edge_case_tables
from tests.support import assert_matches_sql, append_raw_file, query, collect_tuples

STREAMED_FEEDS = ("live_train_status", "tickets", "payments")


@pytest.fixture
def run_disturbed(spark, make_railway, output, monkeypatch):
    """Run a job on the edge-case feeds in three out-of-order parts, with a restart and batch replay."""

    def run(job):
        tables = generate_edge_case_tables()
        folder = make_railway(
            **tables | {name: tables[name][::3] for name in STREAMED_FEEDS}
        )
        job(spark, folder, output_dir=output)
        for offset in (1, 2):
            for name in STREAMED_FEEDS:
                append_raw_file(folder, name, tables[name][offset::3])

        original_commit = TableStore.commit

        def commit_and_fail(store, **changes):
            original_commit(store, **changes)
            raise OSError("stopped before the checkpoint was advanced")

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(TableStore, "commit", commit_and_fail)
            job(spark, folder, output_dir=output, files_per_batch=1)

        result_df = job(spark, folder, output_dir=output, files_per_batch=1)
        assert assert_matches_sql(result_df, folder, load_specification_sql(job)) > 0
        return folder, TableStore(spark, output)

    return run


@pytest.mark.parametrize(
    "job",
    [
        stream_train_positions,
        stream_booking_bursts,
        stream_payment_matching,
        stream_closed_delay_hours,
    ],
)
def test_stream_matches_specification_after_restart_and_replay(run_disturbed, job):
    run_disturbed(job)


def test_rejected_reports_are_quarantined_once(run_disturbed):
    folder, store = run_disturbed(stream_live_status_upsert)
    rejected_sql = """
        select distinct report_id, case
            when delay_minutes < 0 then 'negative_delay'
            when train_id is null then 'unknown_run'
            when station_id not in (select station_id from stations) then 'unknown_station'
            end as why
        from live_train_status
        left join schedules on (train_id, starting_ts) = (schedule_train_id, schedule_starting_ts)
        where why is not null"""
    quarantined = collect_tuples(
        store.read(LIVE_TRAIN_STATUS.quarantine), "report_id", "outcome"
    )
    assert sorted(quarantined) == sorted(query(folder, rejected_sql))


def test_late_reports_are_stored_separately_and_counted_once(run_disturbed):
    folder, store = run_disturbed(stream_station_delays)
    late_rows = query(
        folder,
        """select distinct * from live_train_status
           where received_time > reported_time + interval 2 hours""",
    )
    assert sorted(collect_tuples(store.read(LATE_REPORTS))) == sorted(late_rows) != []
    assert sum(
        count for (count,) in collect_tuples(store.read(HOURLY_DELAYS), "late_reports")
    ) == len(late_rows)


def test_next_day_ticket_resolves_unmatched_payment(spark, make_railway, output):
    paid_at = datetime(2026, 4, 1, 23, 50)
    booked_at = datetime(2026, 4, 2, 0, 5)
    folder = make_railway(payments=[make.payment(payment_time=paid_at)])
    assert collect_tuples(
        stream_payment_matching(spark, folder, output_dir=output)
    ) == [("X1", None, paid_at, Decimal(100), None, "unmatched")]
    append_raw_file(folder, "tickets", [make.ticket(booking_ts=booked_at)])
    assert collect_tuples(
        stream_payment_matching(spark, folder, output_dir=output)
    ) == [("X1", "1", paid_at, Decimal(100), booked_at, "booked")]


@pytest.mark.parametrize("files_per_batch", [1, 10])
def test_aggregates_open_and_closed_windows_with_late_reports(
    spark, make_railway, files_per_batch
):
    def at_hour(hours):
        return make.START + timedelta(hours=hours)

    def make_report(report_id, event_hour, delay, received_hour):
        return make.report(
            report_id,
            at_hour(event_hour),
            delay_minutes=delay,
            received_time=at_hour(received_hour),
        )

    folder = make_railway(
        live_train_status=[make_report(1, 0, 4, 0), make_report(2, 9000, 1, 0)]
    )
    on_time_report = make_report(3, 0.1, 0, 2.99)
    late_report = make_report(4, 0.9, 90, 3)
    append_raw_file(
        folder,
        "live_train_status",
        [on_time_report, late_report, late_report, make_report(5, 1, 6, 1)],
    )
    hourly_df = stream_closed_delay_hours(
        spark, folder, files_per_batch=files_per_batch, now=at_hour(3)
    )
    assert sorted(collect_tuples(hourly_df)) == [
        ("A", at_hour(0), 2, 1, 4, 2, 1, True),
        ("A", at_hour(1), 1, 1, 6, 6, 0, False),
        ("A", at_hour(9000), 1, 1, 1, 1, 0, False),
    ]


def test_handles_min_and_max_timestamps_in_later_batches(spark, make_railway, output):
    folder = make_railway(payments=[make.payment()])
    stream_payment_matching(spark, folder, output_dir=output)
    boundary_times = {"2": datetime.min, "3": datetime.max}
    for pnr, ts in boundary_times.items():
        append_raw_file(folder, "payments", [make.payment(f"X{pnr}", payment_time=ts)])
    stream_payment_matching(spark, folder, output_dir=output)
    append_raw_file(
        folder,
        "tickets",
        [make.ticket(pnr, booking_ts=ts) for pnr, ts in boundary_times.items()],
    )
    outcomes_df = stream_payment_matching(spark, folder, output_dir=output)
    assert sorted(collect_tuples(outcomes_df, "outcome")) == [
        ("booked",),
        ("booked",),
        ("unmatched",),
    ]
    assert dict(collect_tuples(outcomes_df, "transaction_id", "pnr")) == {
        "X1": None,
        "X2": "2",
        "X3": "3",
    }


def test_stream_fails_on_later_file_with_missing_column(spark, make_railway, output):
    folder = make_railway(live_train_status=[make.report(1)])
    stream_station_delays(spark, folder, output_dir=output)
    (first_file,) = Path(folder, "live_train_status.parquet").iterdir()
    pq.write_table(
        pq.read_table(first_file).drop("delay_minutes"),
        first_file.with_name("late 1%.parquet"),
    )
    append_raw_file(folder, "live_train_status", [make.report(2)])
    with pytest.raises(
        StreamingQueryException, match="live_train_status differs in delay_minutes"
    ):
        stream_station_delays(spark, folder, output_dir=output)


def test_files_read_per_batch_do_not_grow_with_history(
    spark, make_railway, output, monkeypatch
):
    folder = make_railway()
    original_read = TableStore.read
    files_read = {}
    for day in range(6):
        append_raw_file(
            folder,
            "live_train_status",
            [make.report(day, make.START + timedelta(days=day))],
        )
        append_raw_file(
            folder,
            "live_train_status",
            [make.report(~day, make.START + timedelta(days=day))],
        )

    def read_and_count_files(store, table, periods=None):
        df = original_read(store, table, periods)
        files_read[store.version] = files_read.get(store.version, 0) + len(
            df.inputFiles()
        )
        return df

    monkeypatch.setattr(TableStore, "read", read_and_count_files)
    assert (
        stream_station_delays(
            spark, folder, output_dir=output, files_per_batch=1
        ).count()
        == 6
    )
    assert max(list(files_read.values())[:-1]) == 3
