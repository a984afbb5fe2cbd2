from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from tallylake.llm.queries import warc_round_trip
from tallylake.llm.warc import describe_records, read_chunks, write_archives
from tallylake.session import create_local_dataframe
from tests.llm.corpus import sort_rows, prose
from tests.support.rows import REFERENCE_TIME, collect_sorted_tuples, values

# The third page is a synthetic injection case: its body mimics the start of a WARC record and its
# URL embeds a WARC header.
PAGES = [
    (5, "https://example.org/a", "<p>same</p>"),
    (2, "https://example.org/b", "<p>same</p>"),
    (3, "https://example.org/é\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\r\n字"),
    (4, None, None),
    (6, "https://example.org/empty", ""),
    (7, "https://example.org/long", prose(1, 30_000)),
    (7, "https://example.org/long", prose(1, 30_000)),
    (None, "https://example.org/c", "<p>same</p>"),
]


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def expected_records(pages, min_bytes=0):
    first_id_by_payload = {}
    for page_id, _, html in sorted(pages, key=lambda page: (page[0] is None, page[0])):
        payload = (html or "").encode()
        is_revisit = payload in first_id_by_payload and len(payload) >= min_bytes
        type_and_reference = (
            ("revisit", first_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        first_id_by_payload.setdefault(payload, page_id)
        yield page_id, len(payload), digest(payload), *type_and_reference


def write_test_archives(spark, output_dir, pages, **options):
    pages_df = create_local_dataframe(
        spark, pages, "page_id long, url string, html string"
    )
    conflicting_columns_df = pages_df.withColumns(
        {name: lit("other") for name in ("digest", "size", "count", "copy")}
    )
    return write_archives(
        conflicting_columns_df, str(output_dir), captured_at=REFERENCE_TIME, **options
    )


@pytest.mark.parametrize("min_bytes", [0, 12, 10**6])
def test_round_trip_resolves_revisit_records(spark, tmp_path, min_bytes):
    files_df = write_test_archives(
        spark,
        tmp_path,
        PAGES,
        min_revisit_bytes=min_bytes,
        chunk_bytes=999,
        file_bytes=900,
    )
    records_df = describe_records(read_chunks(files_df, 4096)).drop("url")
    assert collect_sorted_tuples(records_df) == sort_rows(
        expected_records(PAGES, min_bytes)
    )
    assert sum(values(files_df, "records")) == len(PAGES) and files_df.count() > 1


def test_chunks_reassemble_into_payloads_with_running_digests(spark, tmp_path):
    chunks_df = read_chunks(
        write_test_archives(spark, tmp_path, PAGES, chunk_bytes=777), 1000
    )
    payloads = defaultdict(bytes)
    columns = ("page_id", "chunk_number", "data", "bytes_so_far", "digest_so_far")
    for page_id, _, data, running_size, running_digest in collect_sorted_tuples(
        chunks_df.filter("record_type = 'response'"), *columns
    ):
        payloads[page_id] += data
        assert len(data) <= 1000 and (running_size, running_digest) == (
            len(payloads[page_id]),
            digest(payloads[page_id]),
        )
    assert payloads == {
        n: (html or "").encode() for n, _, html in PAGES if n in (2, 3, 4, 7)
    }


def test_archives_conform_to_warc_format(spark, tmp_path):
    paths = values(write_test_archives(spark, tmp_path, PAGES), "path")
    remaining = b"".join(gzip.decompress(Path(path).read_bytes()) for path in paths)
    record_ids = set()
    while remaining:
        header, _, remaining = remaining.partition(b"\r\n\r\n")
        version, *lines = header.decode("ascii").split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields["Content-Length"])
        assert version == "WARC/1.1" and len(fields) == len(lines)
        assert fields["WARC-Date"] == "2025-06-30T23:00:00Z"
        assert (
            remaining.startswith(b"HTTP/1.1 200 OK")
            and remaining[length : length + 4] == b"\r\n\r\n"
        )
        assert re.fullmatch("<urn:uuid:[-0-9a-f]{36}>", fields["WARC-Record-ID"])
        record_ids.add(fields["WARC-Record-ID"])
        remaining = remaining[length + 4 :]
    assert len(record_ids) == len(PAGES)


# Intentionally corrupt the archive by truncating it or altering the payload.
@pytest.mark.parametrize(
    "damage", [lambda raw: raw[:-9], lambda raw: raw.replace(b"same", b"sane")]
)
def test_corrupt_record_raises(spark, tmp_path, damage):
    (path,) = values(write_test_archives(spark, tmp_path, PAGES[:1]), "path")
    (tmp_path / "bad.warc").write_bytes(
        damage(gzip.decompress(Path(path).read_bytes()))
    )
    with pytest.raises(PythonException, match="CorruptArchive"):
        read_chunks(
            create_local_dataframe(
                spark, [(str(tmp_path / "bad.warc"),)], "path string"
            )
        ).collect()


def test_empty_input_returns_no_records(spark, tmp_path):
    assert (
        collect_sorted_tuples(
            describe_records(read_chunks(write_test_archives(spark, tmp_path, [])))
        )
        == []
    )


def test_round_trip_query_matches_reference_on_export(spark, export_folder):
    data_dir = export_folder("sf0.01")
    pages = collect_sorted_tuples(
        spark.read.parquet(f"{data_dir}/pages.parquet"), "page_id", "url", "html"
    )
    assert collect_sorted_tuples(warc_round_trip(spark, data_dir)) == list(
        expected_records(pages)
    )
