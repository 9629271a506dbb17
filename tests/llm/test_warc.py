"""Tests for writing and reading WARC archives. All pages are synthetic."""

import base64
import gzip
import hashlib
import re
import zlib
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from siltworks.llm.queries import archived_pages
from siltworks.llm.warc import read_archives, write_archives
from siltworks.sinks.output import Output
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    collect_sorted_by_id,
    generate_text,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"
LARGE, SMALL = "é" * 500, "é" * 499 + "e"


def read_archive_files(output):
    return {
        path.name: path.read_bytes()
        for path in Path(output.latest("archives")).iterdir()
    }


def iter_gzip_members(data):
    while data:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(data)
        data = decompressor.unused_data


def test_report_matches_sql(spark, corpus):
    assert_matches_sql(spark, archived_pages, corpus, "pages")


def test_payloads_round_trip_and_large_duplicates_become_revisit_records(
    spark, tmp_path
):
    htmls = [
        LARGE,
        SMALL,
        LARGE,
        SMALL,
        LARGE,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (page_id, "http://a.example/é x\r\nWARC-Type: revisit", html)
        for page_id, html in enumerate(htmls)
    ]
    rows = [(None, None, LARGE), rows[0], *rows[:5], *rows[4:]]
    output = Output(spark, str(tmp_path / "crawl 100%"))
    write_archives(
        spark.createDataFrame(rows, PAGES_SCHEMA).withColumns(
            {"key": F.lit(1), "text": F.lit(2)}
        ),
        output,
    )

    actual = collect_sorted_by_id(read_archives(output))
    assert [row.refers_to for row in actual] == [4, 4, 4, None, 4] + [None] * (
        len(rows) - 5
    )
    assert len({row.record_id for row in actual}) == len(rows)
    assert {row.url for row in actual} == {
        "about:blank",
        "http://a.example/%C3%A9%20x%0D%0AWARC-Type:%20revisit",
    }
    for (page_id, _, html), row in zip(rows, actual, strict=True):
        payload = (html or "").encode()
        assert (row.page_id, row.payload_bytes) == (page_id, len(payload))
        assert row.payload_digest == hashlib.sha1(payload).hexdigest()
        assert (row.record_type, row.payload) == (
            ("revisit", None) if row.refers_to else ("response", payload)
        )
    text = gzip.decompress(b"".join(read_archive_files(output).values())).decode()
    assert set(re.findall("WARC-Refers-To: (.*)\r", text)) < {
        row.record_id for row in actual if row.page_id == 4
    }


def test_file_rollover_is_ordered_and_independent_of_partitioning(
    spark, random, tmp_path
):
    rows = [
        (
            page_id,
            "http://a.example/",
            LARGE if page_id % 3 else generate_text(random, 200),
        )
        for page_id in range(-99, 99)
    ]
    first_output = Output(spark, str(tmp_path / "first"))
    second_output = Output(spark, str(tmp_path / "second"))
    size_options = {"shard_bytes": 60_000, "file_bytes": 5000}
    manifest = sorted(
        write_archives(
            spark.createDataFrame(rows, PAGES_SCHEMA), first_output, **size_options
        ).collect()
    )
    write_archives(
        spark.createDataFrame(rows[::-1], PAGES_SCHEMA).repartition(3),
        second_output,
        **size_options,
    )
    files = read_archive_files(first_output)
    assert files == read_archive_files(second_output) and sorted(files) == [
        entry.file for entry in manifest
    ]
    assert len(files) > 2 * len({name[:12] for name in files}) > 4

    page_ids = []
    for entry in manifest:
        data = files[entry.file]
        assert (entry.n_bytes, entry.sha256) == (
            len(data),
            hashlib.sha256(data).hexdigest(),
        ) and len(data) < 6500
        for record in iter_gzip_members(data):
            header, _, block = record.removesuffix(b"\r\n\r\n").partition(b"\r\n\r\n")
            assert header.startswith(b"WARC/1.1\r\n") and header.endswith(
                b"Content-Length: %d" % len(block)
            )
            assert (
                b"WARC-Block-Digest: sha1:"
                + base64.b32encode(hashlib.sha1(block).digest())
                in header
            )
            page_ids += map(int, re.findall(rb"\nPage-ID: (\S+)", header))
        assert (page_ids[-entry.n_records], page_ids[-1]) == (
            entry.first_page_id,
            entry.last_page_id,
        )
    assert page_ids == list(range(-99, 99))


def test_reader_uses_manifest_and_detects_corruption(spark, out_dir):
    output = Output(spark, out_dir)
    write_archives(spark.createDataFrame([], PAGES_SCHEMA), output)
    assert read_archives(output).collect() == []

    write_archives(
        spark.createDataFrame([(1, "http://a.example/", "intact")], PAGES_SCHEMA),
        output,
    )
    [file] = Path(output.latest("archives")).iterdir()
    file.with_name(f".{file.name}.attempt-0").write_bytes(b"left by a lost task")
    assert [row.payload for row in read_archives(output).collect()] == [b"intact"]
    # Deliberately corrupt the payload.
    file.write_bytes(
        gzip.compress(gzip.decompress(file.read_bytes()).replace(b"intact", b"broken"))
    )
    with pytest.raises(PySparkException, match="is damaged"):
        read_archives(output).collect()
