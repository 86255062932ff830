import hashlib
import io
import struct
from pathlib import Path

import pytest
import zstandard

from railmill.llm.warc import fetch_pages, read_warc, resolve_revisits, write_warc
from railmill.llm.warc_format import read_records
from tests.llm.corpora import EDGE_CASE_TEXTS, index_by_id, prose
from tests.support import collect_tuples


def make_pages_df(spark, rows):
    rows = [(*row, "extra", "extra") for row in rows]
    schema = "page_id bigint, url string, html string, payload string, refers_to string"
    return spark.createDataFrame(rows, schema).coalesce(2)


def html(seed):
    return (
        f"<html><nav>{prose(0, 150)}</nav><article>{prose(seed, 40)}</article></html>"
    )


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory):
    texts = [
        *map(html, range(1, 301)),
        *EDGE_CASE_TEXTS,
        "a\r\n\r\nWARC/1.1\r\n",
        prose(1, 10**5),
    ]
    folder = tmp_path_factory.mktemp("warc") / "crawl of today"
    rows = [(n, f"https://example.org/{n}", text) for n, text in enumerate(texts)]
    write_warc(make_pages_df(spark, rows), str(folder), max_archive_bytes=25_000)
    return folder, texts


def test_payloads_round_trip(spark, archived):
    folder, texts = archived
    rows_by_id = index_by_id(read_warc(spark, str(folder)), "page_id")
    payloads = [(text or "").encode() for text in texts]
    assert [rows_by_id[n].payload for n in range(len(texts))] == payloads
    assert all(
        row.stated_digest == hashlib.sha1(row.payload).hexdigest()
        for row in rows_by_id.values()
    )
    assert len(list(folder.glob("*.warc.zst"))) > 3


def test_each_record_is_separate_zstd_frame_using_archive_dictionary(spark, archived):
    folder, texts = archived
    bytes_with_dict = bytes_without_dict = 0
    for page_id, archive, offset, length, _ in spark.read.parquet(
        f"{folder}/index"
    ).collect():
        content = (folder / archive).read_bytes()
        magic, dict_size = struct.unpack_from("<II", content)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + dict_size])
        )
        frame = content[offset : offset + length]
        assert magic == 0x184D2A5D
        assert (
            zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
        )
        record = zstandard.ZstdDecompressor(dictionary).decompress(frame)
        assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        assert record.endswith((texts[page_id] or "").encode() + b"\r\n\r\n")
        if page_id < 300:
            bytes_with_dict += length
            bytes_without_dict += len(zstandard.compress(record))
    assert bytes_with_dict < bytes_without_dict / 2


def test_rejects_truncated_archive(archived):
    content = next(archived[0].glob("*.warc.zst")).read_bytes()
    with pytest.raises(ValueError, match="ends within a record"):
        list(read_records(io.BytesIO(content[:-5])))


def test_large_duplicate_payloads_become_revisits_of_highest_page_id(spark, output):
    large, small = "é" * 500, "x" * 999
    rows = [(1, "u1", large), (9, "u9", large), (4, None, large)]
    rows += [(5, "a b\r\n", small), (6, "", small)]
    write_warc(
        make_pages_df(spark, [*rows, rows[0], (None, "u", large), (6, "", None)]),
        output,
    )
    rows_by_id = index_by_id(read_warc(spark, output), "page_id")
    assert [
        page_id for page_id, row in sorted(rows_by_id.items()) if row.payload is None
    ] == [1, 4]

    resolved_df = resolve_revisits(read_warc(spark, output), "payload")
    assert sorted(
        collect_tuples(
            resolved_df, "page_id", "record_type", "refers_to", "url", "payload"
        )
    ) == [
        (1, "revisit", 9, "u1", large.encode()),
        (4, "revisit", 9, None, large.encode()),
        (5, "response", None, "a%20b%0D%0A", small.encode()),
        (6, "response", None, None, small.encode()),
        (9, "response", None, "u9", large.encode()),
    ]


def test_fetch_resolves_revisits_and_reads_only_required_records(spark, output):
    texts = {1: html(1), 2: html(2), 3: html(1), 4: None, 5: html(5)}
    write_warc(
        make_pages_df(spark, [(n, f"u{n}", text) for n, text in texts.items()]), output
    )
    # Corrupt the record for page 5 so that any attempt to read it fails.
    index_entry = spark.read.parquet(f"{output}/index").filter("page_id = 5").first()
    with open(f"{output}/{index_entry.archive}", "r+b") as archive:
        archive.seek(index_entry.offset)
        archive.write(bytes(index_entry.length))

    assert sorted(
        collect_tuples(fetch_pages(spark, output, [1, 2, 2, 4, 99, None]))
    ) == [
        (1, "u1", html(1).encode()),
        (2, "u2", html(2).encode()),
        (4, "u4", b""),
    ]


def test_empty_input_writes_no_archives_and_overwrite_is_rejected(spark, output):
    write_warc(make_pages_df(spark, []), output)
    assert read_warc(spark, output).collect() == list(Path(output).glob("*.zst")) == []
    assert fetch_pages(spark, output, [1]).collect() == []
    with pytest.raises(FileExistsError):
        write_warc(make_pages_df(spark, []), output)
