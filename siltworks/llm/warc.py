"""Write web pages to WARC archives and read them back.

    <folder>/archives/edition=1/shard-000012-00003.warc.gz
    <folder>/manifest/edition=1/...parquet

The same pages always produce byte-identical files, regardless of input partitioning. Each task writes to a
temporary file and renames it on completion, so task retries are idempotent.
Readers discover files through the manifest, which is committed last.
"""

import hashlib
import posixpath
from collections.abc import Iterator
from itertools import chain, count, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltworks.functions.structs import named_struct
from siltworks.llm import warc_records as records
from siltworks.llm.batches import CHUNK_BYTES, Columns, map_batches, iter_text_chunks
from siltworks.llm.shards import build_sort_key, shard_and_sort
from siltworks.operators.lookup import broadcast_if_small
from siltworks.operators.rows import union_by_name
from siltworks.session import checkpointed, get_parallelism
from siltworks.sinks.folders import Folder
from siltworks.sinks.output import Output

HEADER_BYTES = 512
HTML_CONTENT_TYPE = "text/html; charset=utf-8"
PAGE_ID_FIELD = "Page-ID"
ORIGINAL_ID_FIELD = "Refers-To-Page-ID"

MANIFEST_SCHEMA = "file string, n_records bigint, n_bytes bigint, sha256 string, first_page_id bigint, last_page_id bigint"
PAGES_SCHEMA = (
    "page_id bigint, url string, record_type string, record_id string, refers_to bigint, "
    "payload binary, payload_bytes bigint, payload_digest string, file string"
)


def write_archives(
    pages: DataFrame,
    output: Output,
    *,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 1000,
    shard_bytes: int = 32 * 2**20,
    file_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Write one WARC record per (`page_id`, `url`, `html`) row, ordered by ID, and return the manifest.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest ID becomes the
    `response`, and the others become `revisit` records that refer to it. Pages are range-partitioned into shards
    of about `shard_bytes`, and a shard rolls over to a new file at `file_bytes` of compressed data. Increase both
    for a large crawl. Pages have no timestamp, so every record uses `date`.

    Null HTML is treated as empty, and null IDs sort first. Duplicate rows each get a record with a unique record ID.
    """
    keyed_df = pages.select(
        F.col("page_id").cast("bigint"),
        "url",
        F.coalesce("html", F.lit("")).cast("binary").alias("text"),
    ).withColumn("key", build_sort_key("page_id", "url", "text"))
    metadata_df = checkpointed(
        keyed_df.select(
            "key",
            "page_id",
            "url",
            F.length("text").alias("size"),
            F.sha2("text", 256).alias("digest"),
        )
    )
    # A revisit marker sorts just before its page, so payloads are shuffled once and never joined.
    revisits_df = _find_revisits(metadata_df.filter(F.col("size") >= min_revisit_bytes))
    combined_df = union_by_name(
        keyed_df.withColumn("is_page", F.lit(True)),
        revisits_df.withColumn("is_page", F.lit(False)),
    )
    sizes_df = metadata_df.select("key", (F.col("size") + HEADER_BYTES).alias("size"))

    with output.replace() as edition:
        uri = Folder(output.spark, edition.path("archives")).arrow_uri

        def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            sorted_rows = (
                row for chunk in iter_text_chunks(batches) for row in chunk.to_pylist()
            )
            for shard, shard_rows in groupby(sorted_rows, itemgetter("shard")):
                page_records = _iter_page_records(shard_rows, date)
                for file_index, first_record in zip(count(), page_records):
                    name = f"shard-{shard:06}-{file_index:05}.warc.gz"
                    yield [
                        [value]
                        for value in _write_file(
                            uri,
                            name,
                            chain([first_record], page_records),
                            file_bytes,
                            date,
                        )
                    ]

        sorted_df = shard_and_sort(
            combined_df, sizes_df, shard_bytes, "is_page", "page_id"
        )
        return edition.table(
            "manifest", map_batches(sorted_df, MANIFEST_SCHEMA, write_partition)
        )


def _find_revisits(metadata_df: DataFrame) -> DataFrame:
    """Return the `key` of each revisit page with the ID, key and URL of its original."""
    latest = F.max(
        named_struct(
            original_id=F.col("page_id"),
            original_key=F.col("key"),
            original_url=F.col("url"),
        )
    )
    originals_df = (
        metadata_df.groupBy("digest")
        .agg(latest.alias("newest"), F.count("*").alias("n"))
        .filter(F.col("n") > 1)
    )
    return (
        metadata_df.join(
            broadcast_if_small(originals_df.select("digest", "newest.*")), "digest"
        )
        .filter(~F.col("page_id").eqNullSafe(F.col("original_id")))
        .select("key", "original_id", "original_key", "original_url")
    )


def _iter_page_records(
    rows: Iterator[dict], date: str
) -> Iterator[tuple[int | None, bytes]]:
    for _, key_rows in groupby(rows, itemgetter("key")):
        revisit, duplicate_counter = None, count()
        for row in key_rows:
            if row["is_page"]:
                yield row["page_id"], _build_page_record(
                    row, next(duplicate_counter), revisit, date
                )
            else:
                revisit = row


def _build_page_record(
    page: dict, duplicate_index: int, revisit: dict | None, date: str
) -> bytes:
    payload = page["text"]
    http_header = records.head(
        records.HTTP_STATUS,
        {"Content-Type": HTML_CONTENT_TYPE, "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": records.record_id(page["key"], duplicate_index),
        "WARC-Date": date,
        "WARC-Target-URI": records.encode_header_uri(page["url"]),
        "WARC-Payload-Digest": records.labelled_digest(payload),
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID_FIELD: page["page_id"],
    }
    if not revisit:
        return records.build_compressed_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": records.record_id(revisit["original_key"], 0),
        "WARC-Refers-To-Target-URI": records.encode_header_uri(revisit["original_url"]),
        "WARC-Refers-To-Date": date,
        ORIGINAL_ID_FIELD: revisit["original_id"],
    }
    return records.build_compressed_record(fields | revisit_fields, http_header)


def _write_file(
    uri: str,
    name: str,
    page_records: Iterator[tuple[int | None, bytes]],
    file_bytes: int,
    date: str,
) -> tuple:
    """Write records until the file reaches `file_bytes` or the iterator is exhausted, and return its manifest row."""
    warcinfo_fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": records.record_id(name, date),
        "WARC-Date": date,
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    warcinfo = records.build_compressed_record(
        warcinfo_fields, b"software: siltworks\r\nformat: WARC File Format 1.1\r\n"
    )
    file_system, folder = fs.FileSystem.from_uri(uri)
    file_system.create_dir(folder)
    temp_path = posixpath.join(
        folder, f".{name}.attempt-{TaskContext.get().taskAttemptId()}"
    )
    digest = hashlib.sha256(warcinfo)
    n_bytes = len(warcinfo)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=CHUNK_BYTES
    ) as file:
        file.write(warcinfo)
        for n_records, (page_id, record) in enumerate(page_records, 1):
            if n_records == 1:
                first_page_id = page_id
            n_bytes += file.write(record)
            digest.update(record)
            if n_bytes >= file_bytes:
                break
    file_system.move(temp_path, posixpath.join(folder, name))
    return name, n_records, n_bytes, digest.hexdigest(), first_page_id, page_id


def read_archives(output: Output) -> DataFrame:
    """Read the committed archives into one row per page, including its `record_type`, `record_id` and `file`.

    For a revisit, `payload` is null and `refers_to` identifies the page that stores it. `payload_bytes` and
    `payload_digest` (hex SHA-1) always describe the full payload. Every block is verified against its digest.
    """
    spark = output.spark
    manifest_df = output.read("manifest", MANIFEST_SCHEMA).select("edition", "file")
    uris = {
        edition: Folder(spark, output.path("archives", edition)).arrow_uri
        for edition in output.editions()
    }

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pages, n_bytes = [], 0
        for entry in (row for batch in batches for row in batch.to_pylist()):
            for page in _read_file(uris[entry["edition"]], entry["file"]):
                pages.append(page.values())
                n_bytes += page["payload_bytes"] + HEADER_BYTES
                if n_bytes >= 4 * CHUNK_BYTES:
                    yield list(zip(*pages))
                    pages, n_bytes = [], 0
        if pages:
            yield list(zip(*pages))

    return map_batches(
        manifest_df.repartition(get_parallelism(spark)), PAGES_SCHEMA, read_partition
    )


def _read_file(uri: str, name: str) -> Iterator[dict]:
    file_system, folder = fs.FileSystem.from_uri(uri)
    with file_system.open_input_stream(
        posixpath.join(folder, name), None, CHUNK_BYTES
    ) as file:
        for fields, block in records.read_records(file):
            if fields["WARC-Type"] != "warcinfo":
                yield _parse_page(fields, block) | {"file": name}


def _parse_page(fields: dict[str, str], block: bytes) -> dict:
    http_header, _, payload = block.partition(records.BLANK_LINE)
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in (PAGE_ID_FIELD, ORIGINAL_ID_FIELD)
    )
    if fields["WARC-Type"] == "revisit":
        n_bytes = int(
            records.parse_header_fields(http_header.splitlines()[1:])["Content-Length"]
        )
        payload = None
        digest = records.to_hex_digest(fields["WARC-Payload-Digest"])
    else:
        n_bytes = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
    return {
        "page_id": page_id,
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "record_id": fields["WARC-Record-ID"],
        "refers_to": refers_to,
        "payload": payload,
        "payload_bytes": n_bytes,
        "payload_digest": digest,
    }
