import random
from datetime import datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from railmill.sources import files
from railmill.sources.periods import get_covering_periods
from railmill.sources.railway import ParquetRailway, open_railway
from railmill.sources.schemas import SchemaMismatchError, Table
from railmill.sources.scratch import materialise, get_shared_folder, workspace
from railmill.sources.store import TableStore
from railmill.sources.text import read_csv, write_csv
from tests.support import sort_rows, select, collect_tuples

NOTES = Table("notes", {"id": "int", "text": "string"}, key=("id",))
EVENTS = Table(
    "events", {"id": "int", "at": "timestamp_ntz", "text": "string"}, ("id",), "at"
)
MONDAY = datetime(2026, 4, 13, 9)
TUESDAY = datetime(2026, 4, 14, 9)


@pytest.mark.parametrize(
    "change",
    [
        lambda df: df.drop("amount"),
        lambda df: df.withColumn("amount", F.col("amount").cast("double")),
        lambda df: df.withColumn("amount_in_cents", F.lit(1)),
    ],
    ids=["missing", "retyped", "added"],
)
def test_rejects_table_with_schema_mismatch(spark, awkward, tmp_path, change):
    payments_df = open_railway(spark, awkward).delivered("payments")
    change(payments_df).write.parquet(str(tmp_path / "payments.parquet"))
    with pytest.raises(SchemaMismatchError, match="payments differs in amount"):
        open_railway(spark, tmp_path).verify("payments")
    with pytest.raises(SchemaMismatchError, match="payments differs in amount"):
        ParquetRailway(spark, tmp_path, strict=True).rows("payments")


def test_csv_round_trip_preserves_strings(spark, output):
    # Synthetic edge cases for CSV quoting, escaping and null handling.
    tokens = [
        *'",\\\n\r\t #\0;a\N{NBSP}\N{LINE SEPARATOR}\N{BOM}\N{TRAIN}',
        "\r\n",
        "null",
        "\\N",
    ]
    rng = random.Random(3)
    texts = [None, "", "x" * 50000, *tokens]
    texts += ["".join(rng.choices(tokens, k=rng.randint(2, 6))) for _ in range(2000)]
    rows = [(text, rng.choice(texts), rng.choice(texts)) for text in texts]
    rows += [(text, text, text) for text in texts[:30]]
    table = Table("texts", dict.fromkeys("abc", "string"), key=())

    write_csv(spark.createDataFrame(rows, table.ddl), output)
    actual = collect_tuples(read_csv(spark, output, table))
    assert sort_rows(actual) == sort_rows((*row, None) for row in rows)


def test_materialise_writes_to_shared_folder(spark):
    materialised_df = materialise(spark.range(5))
    assert materialised_df.count() == 5
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in materialised_df.inputFiles()
    )


def test_workspace_cleans_up_all_but_retained_tables(spark):
    with workspace(spark):
        with workspace(spark) as retain:
            intermediate_df = materialise(spark.range(5))
            retained_df = retain(intermediate_df)
        assert not any(
            files.exists(spark, path) for path in intermediate_df.inputFiles()
        )
        assert retained_df.count() == 5
    assert not any(files.exists(spark, path) for path in retained_df.inputFiles())


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_publishing_never_overwrites(spark, tmp_path):
    (tmp_path / "result").mkdir()
    with pytest.raises(FileExistsError), files.publishing(
        spark, str(tmp_path), "result"
    ) as staging_dir:
        files.write_text(spark, f"{staging_dir}/note.txt", "new")
    assert list(tmp_path.rglob("*")) == [tmp_path / "result"]


class TestStore:
    @pytest.fixture
    def rows(self, spark):
        return lambda table, *values: {table: spark.createDataFrame(values, table.ddl)}

    def test_table_folder_reflects_latest_commit(self, spark, output, rows):
        store = TableStore(spark, output)
        assert store.read(NOTES).isEmpty()
        store.commit(append=rows(NOTES, (1, "a"), (None, "c")))
        store.commit(append=rows(NOTES, (2, "b")))
        assert select(output, "notes") == [(1, "a"), (2, "b"), (None, "c")]

        store.commit(replace={NOTES: store.read(NOTES).filter("id = 2")})
        assert (
            select(output, "notes") == collect_tuples(store.read(NOTES)) == [(2, "b")]
        )
        assert (
            len(select(output, "_retired/00000003/notes"))
            == TableStore(spark, output).version
            == 3
        )

    @pytest.mark.parametrize("renames", range(1, 5))
    def test_interrupted_commit_is_rolled_forward(
        self, spark, output, rows, monkeypatch, renames
    ):
        store = TableStore(spark, output)
        original_rename = files.rename
        allowed_renames = iter(range(renames))
        store.commit(append=rows(NOTES, (1, "old")) | rows(EVENTS, (1, MONDAY, "a")))

        def rename_or_fail(*args):
            if next(allowed_renames, None) is None:
                raise OSError("stopped halfway")
            original_rename(*args)

        events = rows(EVENTS, (2, MONDAY, "b"), (3, TUESDAY, "c"))
        with monkeypatch.context() as patch, pytest.raises(
            OSError, match="stopped halfway"
        ):
            patch.setattr(files, "rename", rename_or_fail)
            store.commit(append=events, replace=rows(NOTES, (1, "new")))
        assert collect_tuples(TableStore(spark, output).read(NOTES)) == [(1, "new")]
        assert select(output, "events", "id") == [(1,), (2,), (3,)]

    def test_failed_commit_leaves_tables_unchanged(self, spark, output, rows):
        failing_df = spark.range(1).select(
            "id", F.raise_error("lost").cast("string").alias("text")
        )
        with pytest.raises(PySparkException):
            TableStore(spark, output).commit(
                append=rows(EVENTS, (1, MONDAY, "a")) | {NOTES: failing_df}
            )
        assert EVENTS not in TableStore(spark, output)
        assert not list(Path(output).rglob("*.parquet"))

    def test_rejects_commit_from_stale_writer(self, spark, output, rows):
        first_writer = TableStore(spark, output)
        second_writer = TableStore(spark, output)
        first_writer.commit(append=rows(NOTES, (1, "first")))
        with pytest.raises(FileExistsError):
            second_writer.commit(append=rows(NOTES, (1, "second")))
        assert collect_tuples(TableStore(spark, output).read(NOTES)) == [(1, "first")]

    def test_day_partitions_are_read_and_overwritten_independently(
        self, spark, output, rows
    ):
        store = TableStore(spark, output)
        noon = MONDAY + timedelta(hours=3)
        store.commit(
            append=rows(EVENTS, (1, MONDAY, "a"), (2, TUESDAY, "b"), (3, noon, "c"))
        )
        morning_periods = get_covering_periods(
            store.read(EVENTS).filter("id = 1"), "at", timedelta(hours=1)
        )
        morning_df = store.read(EVENTS, morning_periods)
        assert all("day=2026-04-13" in path for path in morning_df.inputFiles())

        store.commit(replace_days=rows(EVENTS, (2, TUESDAY, "B")))
        assert collect_tuples(morning_df) == [(1, MONDAY, "a")]
        assert select(output, "events", "id, text") == [(1, "a"), (2, "B"), (3, "c")]
        assert store.read(EVENTS, []).isEmpty()
