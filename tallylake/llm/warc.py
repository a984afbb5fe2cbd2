"""Write and read WARC 1.1 archives through a chunked record table.

For both reads and writes, a payload is a series of rows keyed by ``record_id`` and
``chunk_number``. Tasks stream chunks through gzip and an incremental SHA-1, so no record has to fit
in a task's memory. Each record is a separate gzip member, as replay tools expect.

Tasks access the folder through ``pyarrow.fs``, so it may be a path or a ``file``, ``hdfs``, ``s3``
or ``gs`` URI. Each task attempt writes uniquely named files, and the manifest lists only the files
from attempts that Spark commits. Use the manifest to find archives rather than listing the folder.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    sha1,
    struct,
    substring,
    to_json,
    transform,
    when,
)

from tallylake.llm.documents import materialize_for_join, text_bytes
from tallylake.operators.tasks import streamed
from tallylake.session import materialize

CHUNK_BYTES = 1 << 20
MANIFEST = "_manifest"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HEADER_CHUNK = -1
_MAX_HEADER_LINE = 1 << 20
_RECORD_TERMINATOR = b"\r\n\r\n"
_MANIFEST_SCHEMA = "path string, records long, bytes long"
_CHUNKS_SCHEMA = (
    "record_id string, chunk_number int, is_last boolean, bytes_so_far long, digest_so_far string, "
    "record_type string, page_id long, url string, refers_to string, data binary"
)


class CorruptArchive(ValueError):
    """A record is truncated, malformed, or does not match its digest."""


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
    file_bytes: int = 256 << 20,
) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest
    ``page_id`` (nulls last, ties broken by URL) gets a response record, and the rest, including
    exact duplicates of that row, get revisit records. Null HTML is written as an empty payload and
    a null URL as ``about:blank``. Output rolls over to a new file after the record that reaches
    ``file_bytes``. Returns each file's ``path``, ``records`` and ``bytes``, which are also stored
    as the folder's manifest. Empty input produces no archive files.
    """
    payload = col("payload")
    captures = pages.select(
        col("page_id").cast("long").alias("page_id"),
        "url",
        text_bytes("html").alias("payload"),
    ).withColumns({"digest": sha1(payload), "size": length(payload).cast("long")})
    chunk_count = ceil(col("size") / chunk_bytes).cast("int")
    payload_chunks = transform(
        sequence(lit(0), greatest(chunk_count - 1, lit(0))),
        lambda index: substring(payload, index * chunk_bytes + 1, chunk_bytes),
    )
    chunks = captures.select(
        _record_id(col("page_id"), col("url"), lit(1)).alias("record_id"),
        posexplode(payload_chunks).alias("chunk_number", "data"),
    )
    table = _build_header_rows(captures, min_revisit_bytes).unionByName(
        chunks, allowMissingColumns=True
    )
    warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    manifest = streamed(
        table.repartition("record_id").sortWithinPartitions(
            "record_id", "chunk_number"
        ),
        lambda rows: _write_files(rows, folder, warc_date, file_bytes),
        _MANIFEST_SCHEMA,
    )
    manifest.write.parquet(f"{folder}/{MANIFEST}")
    return list_archives(pages.sparkSession, folder)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of a folder that :func:`write_archives` has finished writing."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/{MANIFEST}")


def read_chunks(files: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the archives in the ``path`` column, gzipped or not, as a chunked record table.

    Every record has at least one row, with ``record_id``, ``chunk_number``, ``data``, ``is_last``,
    the payload's running size (``bytes_so_far``) and base32 SHA-1 (``digest_so_far``), and the
    header fields ``record_type``, ``page_id``, ``url`` and ``refers_to``. Payloads exclude HTTP
    headers. A corrupt record raises :class:`CorruptArchive`.
    """

    def read_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (uri,) in rows:
            file_system, path = _resolve_filesystem(uri)
            with file_system.open_input_stream(path) as stream:
                yield from _read_records(
                    io.BufferedReader(stream, 1 << 16), chunk_bytes
                )

    num_partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return streamed(
        files.select("path").dropna().repartition(num_partitions),
        read_partition,
        _CHUNKS_SCHEMA,
    )


def describe_records(chunks: DataFrame) -> DataFrame:
    """Summarize each response or revisit in a materialized chunk table, resolving revisits.

    Returns ``page_id``, ``url``, ``payload_bytes``, ``payload_digest``, ``record_type`` and, for a
    revisit, the ``page_id`` that it ``refers_to``. If the referenced response is missing,
    ``payload_bytes``, ``payload_digest`` and ``refers_to`` are null.
    """
    records = chunks.filter("is_last")
    responses = records.filter(col("record_type") == "response").select(
        "record_id",
        "page_id",
        "url",
        col("bytes_so_far").alias("payload_bytes"),
        col("digest_so_far").alias("payload_digest"),
        "record_type",
    )
    originals = responses.drop("url", "record_type").withColumnRenamed(
        "page_id", "refers_to"
    )
    revisits = (
        records.filter(col("record_type") == "revisit")
        .select(col("refers_to").alias("record_id"), "page_id", "url", "record_type")
        .join(originals, "record_id", "left")
    )
    return responses.unionByName(revisits, allowMissingColumns=True).drop("record_id")


def _record_id(page_id: Column, url: Column, copy_number: Column) -> Column:
    """Build a deterministic record ID that is stable across task attempts and runs."""
    id_fields = struct(
        page_id.alias("page"), url.alias("url"), "digest", copy_number.alias("copy")
    )
    return md5(to_json(id_fields))


def _build_header_rows(captures: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build one header row per record, which sorts before the record's payload chunks."""
    capture_counts = materialize(
        captures.groupBy("page_id", "url", "digest", "size").count(), "captures"
    )
    first_capture = F.min(
        struct(col("page_id").isNull().alias("unnamed"), "page_id", "url")
    )
    originals = materialize_for_join(
        capture_counts.groupBy("digest").agg(first_capture.alias("first"))
    )
    record_id = _record_id(col("page_id"), col("url"), col("copy"))
    first_copy_id = _record_id(col("page_id"), col("url"), lit(1))
    original_id = _record_id(col("first.page_id"), col("first.url"), lit(1))
    is_small = col("size") < min_revisit_bytes
    return (
        capture_counts.join(originals, "digest")
        .withColumn("copy", explode(sequence(lit(1), "count")))
        .select(
            # Duplicates of a small row are also responses, so they need the first copy's chunks.
            when(is_small, first_copy_id).otherwise(record_id).alias("record_id"),
            lit(_HEADER_CHUNK).alias("chunk_number"),
            struct(
                record_id.alias("id"),
                "page_id",
                "url",
                "digest",
                "size",
                when(~is_small & (record_id != original_id), original_id).alias(
                    "refers_to"
                ),
            ).alias("header"),
        )
    )


def _write_files(
    rows: Iterator[tuple], folder: str, warc_date: str, file_bytes: int
) -> Iterator[tuple]:
    records = _serialize_records(rows, warc_date)
    for first_record in records:
        uri = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        file_system, path = _resolve_filesystem(uri)
        file_system.create_dir(path.rpartition("/")[0])
        count = size = 0
        with file_system.open_output_stream(
            path, compression=None, buffer_size=1 << 20
        ) as file:
            for record in chain([first_record], records):
                compressor = zlib.compressobj(1, wbits=31)
                size += sum(file.write(compressor.compress(part)) for part in record)
                size, count = size + file.write(compressor.flush()), count + 1
                if size >= file_bytes:
                    break
        yield uri, count, size


def _serialize_records(
    rows: Iterator[tuple], warc_date: str
) -> Iterator[Iterable[bytes]]:
    """Yield each record as an iterable of bytes, given sorted rows of a chunked record table."""
    for _, record_rows in groupby(rows, itemgetter(0)):
        chunk_groups = groupby(record_rows, itemgetter(1))
        headers = [row[2] for row in next(chunk_groups)[1]]
        # Duplicate input rows produce duplicate chunks, so keep one per chunk number.
        payload = (next(duplicates)[3] for _, duplicates in chunk_groups)
        if len(headers) > 1:
            payload = list(payload)
        for header in headers:
            yield chain(
                [_serialize_headers(header, warc_date)],
                () if header["refers_to"] else payload,
                [_RECORD_TERMINATOR],
            )


def _serialize_headers(header: Mapping, warc_date: str) -> bytes:
    """Serialize the WARC and HTTP headers that precede a payload."""
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {header['size']}\r\n\r\n"
    )
    original_id = header["refers_to"]
    fields = {
        "WARC-Type": "revisit" if original_id else "response",
        "WARC-Record-ID": _urn(header["id"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(
            header["url"] or "about:blank", safe="%/:?#[]@!$&'()*+,;="
        ),
        "WARC-Page-ID": header["page_id"],
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(header["digest"])).decode(),
        "WARC-Profile": original_id and REVISIT_PROFILE,
        "WARC-Refers-To": original_id and _urn(original_id),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header) + (0 if original_id else header["size"]),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{lines}\r\n{http_header}".encode()


def _urn(name_hash: str) -> str:
    return f"<{uuid.UUID(name_hash, version=3).urn}>"


def _read_records(stream: BinaryIO, chunk_bytes: int) -> Iterator[tuple]:
    while version := stream.readline(_MAX_HEADER_LINE):
        if not version.startswith(b"WARC/"):
            raise CorruptArchive(f"Expected a record, but found {version[:40]!r}")
        fields = _read_fields(stream)
        record_id = fields.get("warc-record-id")
        record_type = fields.get("warc-type")
        if not fields.get("content-length", "").isdigit():
            raise CorruptArchive(f"Record {record_id} has no length")
        remaining = int(fields["content-length"])
        if fields.get("content-type", "").startswith("application/http"):
            while remaining and (
                line := stream.readline(min(remaining, _MAX_HEADER_LINE))
            ):
                remaining -= len(line)
                if line in (b"\r\n", b"\n"):
                    break
        page_id = int(fields["warc-page-id"]) if "warc-page-id" in fields else None
        metadata = (
            record_type,
            page_id,
            fields.get("warc-target-uri"),
            fields.get("warc-refers-to"),
        )
        hasher, size = hashlib.sha1(), remaining
        for chunk_number, start in enumerate(range(0, max(size, 1), chunk_bytes)):
            end = min(start + chunk_bytes, size)
            data = stream.read(end - start)
            hasher.update(data)
            digest = base64.b32encode(hasher.digest()).decode()
            if len(data) < end - start or (
                end == size
                and stream.read(len(_RECORD_TERMINATOR)) != _RECORD_TERMINATOR
            ):
                raise CorruptArchive(f"Record {record_id} is cut off")
            expected = re.fullmatch(
                "sha1:([A-Z2-7]{32})", fields.get("warc-payload-digest", "")
            )
            if (
                end == size
                and record_type == "response"
                and expected
                and expected[1] != digest
            ):
                raise CorruptArchive(f"Record {record_id} does not match its digest")
            yield record_id, chunk_number, end == size, end, digest, *metadata, data


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields = {}
    while (line := stream.readline(_MAX_HEADER_LINE)).strip():
        if len(line) == _MAX_HEADER_LINE and not line.endswith(b"\n"):
            raise CorruptArchive(
                f"A header line has more than {_MAX_HEADER_LINE} bytes"
            )
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
