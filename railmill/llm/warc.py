"""Archive web pages as dictionary-compressed WARC files, and read them back.

Records are compressed individually, which allows random access but misses redundancy across pages.
A Zstandard dictionary trained on a sample of the records recovers those savings. Tasks stream the
archives through ``pyarrow.fs``, so the directory can be on any file system it supports.
"""

import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime
from itertools import chain, count, groupby
from operator import itemgetter

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from railmill.clock import DEFAULT_NOW
from railmill.llm import warc_format
from railmill.llm.arrays import iter_text_slices
from railmill.llm.corpus import deduplicate_by_id
from railmill.operators.concurrency import repartition_by_key
from railmill.operators.joins import join_skewed
from railmill.operators.narrowing import FilterValues, narrow
from railmill.sources import files
from railmill.sources.scratch import materialise, workspace

MIN_REVISIT_BYTES = 1000
# Maximum record count and payload size per record for the dictionary training sample.
SAMPLE_RECORDS = 1000
SAMPLE_PAYLOAD_BYTES = 2**17
DICTIONARY_BYTES = 110 * 2**10
BATCH_BYTES = 2**22

INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "refers_to": pa.int64(),
    }
)
RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "stated_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime = DEFAULT_NOW,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    max_archive_bytes: int = 10**9,
    compression_level: int = 6,
) -> None:
    """Publish one record per page (``page_id``, ``url``, ``html``) to a new directory ``path``.

    The output contains ``*.warc.zst`` archives and the Parquet table ``index`` with each record's
    location; see ``INDEX_SCHEMA``. The payload is the UTF-8 encoded HTML, and ``captured_at`` is a
    UTC timestamp. Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    largest id is stored as a response record, and the others as revisit records that refer to it.

    Null HTML becomes an empty payload. A null or empty URL is read back as null, and characters not
    allowed in a URI are percent-encoded. Rows with a null id are dropped and the rest are
    deduplicated by id. Empty input produces no archives.
    """
    spark = pages.sparkSession
    warc_date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    pages = pages.select(F.col("page_id").cast("long"), "url", payload)
    pages = deduplicate_by_id(pages, "page_id", "payload")
    dictionary = _train_dictionary(pages, warc_date)

    with workspace(spark), files.publishing(
        spark, *files.split_path(path)
    ) as staging_path:
        base_uri = files.qualify_path(spark, staging_path)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            compressor = zstandard.ZstdCompressor(
                compression_level,
                zstandard.ZstdCompressionDict(dictionary),
                write_checksum=True,
            )
            frames = (
                (
                    page,
                    compressor.compress(warc_format.build_page_record(page, warc_date)),
                )
                for batch in batches
                for row_slice in iter_text_slices(batch["payload"])
                for page in batch[row_slice].to_pylist()
            )
            header = warc_format.build_dictionary_frame(dictionary)
            return _to_record_batches(
                _write_archives(frames, base_uri, header, max_archive_bytes),
                INDEX_SCHEMA,
            )

        # Partition and sort by id so that task retries write identical archives.
        (
            pages.repartition("page_id")
            .join(_find_revisits(pages, min_revisit_bytes), "page_id", "left")
            .sortWithinPartitions("page_id")
            .mapInArrow(write_partition, from_arrow_schema(INDEX_SCHEMA))
            .write.parquet(f"{staging_path}/index")
        )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read archives written by :func:`write_warc` as one row per record; see ``RECORDS_SCHEMA``."""
    base_uri = files.qualify_path(spark, path)
    archive_names = [
        name for name in files.list_names(spark, path) if name.endswith(".warc.zst")
    ]

    def read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        filesystem, root = fs.FileSystem.from_uri(base_uri)
        for archive_idx in chain.from_iterable(
            batch["id"].to_pylist() for batch in batches
        ):
            with filesystem.open_input_stream(
                f"{root}/{archive_names[archive_idx]}", None, 2**20
            ) as archive:
                yield from map(
                    warc_format.parse_record, warc_format.read_records(archive)
                )

    return spark.range(0, len(archive_names), 1, len(archive_names) or 1).mapInArrow(
        lambda batches: _to_record_batches(read_archives(batches), RECORDS_SCHEMA),
        from_arrow_schema(RECORDS_SCHEMA),
    )


def fetch_pages(spark: SparkSession, path: str, page_ids: FilterValues) -> DataFrame:
    """Return ``page_id``, ``url`` and the full ``payload`` by id, without scanning the archives.

    The index locates the frames of the requested pages and of any responses their revisits refer
    to. Only these frames and their archives' dictionaries are read. Unknown and null ids are
    ignored, and duplicate ids return a single row.
    """
    base_uri = files.qualify_path(spark, path)

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        filesystem, root = fs.FileSystem.from_uri(base_uri)
        entries = chain.from_iterable(batch.to_pylist() for batch in batches)
        for name, archive_entries in groupby(entries, itemgetter("archive")):
            with filesystem.open_input_file(f"{root}/{name}") as archive:
                decompressor = zstandard.ZstdDecompressor(
                    warc_format.read_dictionary(archive)
                )
                for entry in archive_entries:
                    frame = archive.read_at(entry["length"], entry["offset"])
                    yield warc_format.parse_record(decompressor.decompress(frame))

    index = spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(f"{path}/index")
    with workspace(spark) as persist_result:
        requested = materialise(narrow(index, page_ids, "page_id"))
        required_ids = requested.select(F.explode(F.array("page_id", "refers_to")))
        records = materialise(
            repartition_by_key(narrow(index, required_ids, "page_id"), "archive")
            .sortWithinPartitions("archive", "offset")
            .mapInArrow(
                lambda batches: _to_record_batches(
                    fetch_records(batches), RECORDS_SCHEMA
                ),
                from_arrow_schema(RECORDS_SCHEMA),
            )
        )
        pages = resolve_revisits(records, "payload").join(
            requested, "page_id", "left_semi"
        )
        return persist_result(pages.select("page_id", "url", "payload"))


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Copy the referenced response's ``columns`` and page id (``refers_to``) to each revisit."""
    responses = records.where(F.col("record_type") == "response").select(
        F.col("record_id").alias("refers_to_record"),
        F.col("page_id").alias("refers_to"),
        F.struct(*columns).alias("response"),
    )
    resolved = join_skewed(
        records.where(F.col("record_type") == "revisit"),
        responses,
        ["refers_to_record"],
        "left",
    )
    resolved = resolved.withColumns({name: F.col("response")[name] for name in columns})
    return records.where(F.col("record_type") == "response").unionByName(
        resolved.drop("response"), allowMissingColumns=True
    )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return the pages that duplicate another page's payload, shuffling digests, not payloads."""
    digests = materialise(
        pages.where(F.length("payload") >= min_bytes).select(
            "page_id", "url", F.unhex(F.sha2("payload", 256)).alias("digest")
        )
    )
    originals = (
        digests.groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where(F.col("copies") > 1)
    )
    return (
        join_skewed(digests, originals, ["digest"])
        .where(F.col("page_id") != F.col("original.page_id"))
        .select("page_id", "original.*")
        .toDF("page_id", "refers_to", "refers_to_url")
    )


def _train_dictionary(pages: DataFrame, warc_date: str) -> bytes:
    sample_modulus = max(pages.count() // SAMPLE_RECORDS, 1)
    size = F.length("payload") + F.coalesce(F.octet_length("url"), F.lit(0))
    is_sampled = (F.pmod(F.xxhash64("page_id"), F.lit(sample_modulus)) == 0) & (
        size <= SAMPLE_PAYLOAD_BYTES
    )
    sample = pages.where(is_sampled).orderBy("page_id").limit(SAMPLE_RECORDS).collect()
    # Empty pages provide header samples and let training succeed even with very few input pages.
    empty_pages = (
        {"page_id": page_id, "url": None, "payload": b""} for page_id in range(32)
    )
    training_pages = chain((page.asDict() for page in sample), empty_pages)
    records = [
        warc_format.build_page_record(page, warc_date) for page in training_pages
    ]
    return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=1024, d=8).as_bytes()


def _write_archives(
    frames: Iterator[tuple[dict, bytes]], base_uri: str, header: bytes, max_bytes: int
) -> Iterator[dict]:
    """Write a task's frames to archives and yield their index rows.

    Each archive is written to a staging path and renamed only once it is complete.
    """
    filesystem, root = fs.FileSystem.from_uri(base_uri)
    for archive_idx, first in zip(count(), frames):
        name = f"part-{TaskContext.get().partitionId():05}-{archive_idx:03}.warc.zst"
        staging_path = f"{root}/_draft-{uuid.uuid4().hex}"
        with filesystem.open_output_stream(staging_path, None, 2**20) as archive:
            offset = archive.write(header)
            for page, frame in chain([first], frames):
                entry = page["page_id"], name, offset, len(frame), page["refers_to"]
                yield dict(zip(INDEX_SCHEMA.names, entry, strict=True))
                offset += archive.write(frame)
                if offset >= max_bytes:
                    break
        filesystem.move(staging_path, f"{root}/{name}")


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += 512 + len(row.get("payload") or b"")
        if buffered_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
