from datetime import datetime
from pathlib import Path

import pytest

from railmill.cli import main
from railmill.plans.report_suite import STANDARD_REPORTS, report_suite_run
from railmill.specification import load_specification_sql
from tests import builders as make
from tests.support import assert_matches_sql, select, collect_tuples


def test_rerun_after_failure_publishes_only_missing_reports(
    spark, awkward, output, monkeypatch
):
    def failing_report(_spark, _source):
        raise OSError("stopped halfway")

    requests = [("first", "U1", None)]
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="stopped halfway"
    ):
        patch.setitem(STANDARD_REPORTS, "zone_revenue", failing_report)
        report_suite_run(spark, awkward, output_dir=output, requests=requests)
    existing_files = set(Path(output).rglob("*.parquet"))

    counts = dict(
        collect_tuples(
            report_suite_run(spark, awkward, output_dir=output, requests=requests)
        )
    )
    changed_files = set(Path(output).rglob("*.parquet")) ^ existing_files
    assert {path.parent.name for path in changed_files} == {"zone_revenue"}
    assert len(counts) == 47
    assert counts.pop("user_profile_lookup") == 1
    for name, count in counts.items():
        unordered_sql = (
            f"select * from (\n{load_specification_sql(STANDARD_REPORTS[name])})"
        )
        published = spark.read.parquet(f"{output}/{name}")
        assert assert_matches_sql(published, awkward, unordered_sql) == count


def test_suite_accepts_reporting_time_and_report_names(spark, make_railway):
    folder = make_railway(**make.valid_tables())
    names = ["upcoming_schedule", "power_users"]
    counts = report_suite_run(spark, folder, now=datetime(2026, 4, 1), names=names)
    assert dict(collect_tuples(counts)) == {"upcoming_schedule": 1, "power_users": 0}
    with pytest.raises(ValueError, match="no_such_report"):
        report_suite_run(spark, folder, names=["no_such_report"])


def test_suite_rejects_missing_or_changed_profile_requests(spark, make_railway, output):
    folder = make_railway(**make.valid_tables())
    name_args = ["--names", "user_profile_lookup"]
    with pytest.raises(ValueError, match="needs requests"):
        report_suite_run(spark, folder, output_dir=output)
    main(
        [
            "report_suite_run",
            folder,
            "--output-dir",
            output,
            *name_args,
            "--requests",
            "first,U1,",
        ]
    )
    assert select(output, "user_profile_lookup", "request_id, user_id") == [
        ("first", "U1")
    ]
    other_requests = spark.sql("select 'second' request_id, 'U1' user_id, 'none' email")
    with pytest.raises(ValueError, match="use another folder"):
        report_suite_run(spark, folder, output_dir=output, requests=other_requests)
