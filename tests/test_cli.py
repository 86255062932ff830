import pytest

from railmill.cli import main
from railmill.jobs import all_jobs
from tests import builders as make
from tests.support import collect_tuples


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(all_jobs()) <= set(capsys.readouterr().out.split())


def test_job_accepts_timestamp_and_key_args_and_saves_result(
    spark, make_railway, output
):
    input_dir = make_railway(**make.valid_tables())
    key_args = ["--travellers", "Traveller 1-N1,1990-01-01", "Nobody,2000-01-01"]
    save_args = ["--save", output, "--format", "csv"]
    main(
        [
            "upcoming_passenger_journeys",
            input_dir,
            "--now",
            "2026-04-01T00:00",
            *key_args,
            *save_args,
        ]
    )
    assert collect_tuples(spark.read.csv(output, header=True), "pnr", "train_name") == [
        ("1", "Train T1")
    ]


def test_reads_lookup_keys_from_parquet(spark, make_railway, output, capsys):
    spark.createDataFrame([("City B",)], "name string").write.parquet(output)
    main(
        ["city_stations", make_railway(**make.valid_tables()), "--cities", f"@{output}"]
    )
    stdout = capsys.readouterr().out
    assert "Station B" in stdout and "Station A" not in stdout


def test_changes_option_excludes_purged_rows_from_report(
    spark, make_railway, output, capsys
):
    input_dir = make_railway(**make.valid_tables())
    main(
        [
            "ticket_purge_cascade",
            input_dir,
            "--before",
            "2026-05-01",
            "--output-dir",
            output,
        ]
    )
    for changes_args, expect_row in (([], True), (["--changes", output], False)):
        capsys.readouterr()
        main(["daily_passengers", input_dir, *changes_args])
        assert ("2026-04-15" in capsys.readouterr().out) is expect_row
