"""Web archives in ZIP packages: writing them, and reading records in place.

A package stores, uncompressed, an archive of separately compressed WARC records
and an index of their places.  A reader needs only the directory at the end of the
package and the index to fetch any record by its range of bytes.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clvkit.llm.tables import read_table, shared_path, written

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
PACKAGE_BYTES = 64 << 20
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ROWS_AT_ONCE = 500

#: Signatures of the ZIP end records, and the 32-bit value that refers to a ZIP64 field.
END_RECORD, END_RECORD_64, LOCATOR_64 = b"PK\x05\x06", b"PK\x06\x06", b"PK\x06\x07"
FULL_32 = 0xFFFFFFFF


def _open(path: str) -> tuple:
    """File system and inner path of a location, for whatever store its address names."""
    from pyarrow import fs

    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path[5:]
    return fs.FileSystem.from_uri(path)


# ---------------------------------------------------------------- writing


def _record(headers: dict[str, str], block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in {**headers, "Content-Length": len(block)}.items())
    return gzip.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n", 1, mtime=0)


def page_record(page_id, url: str, payload: bytes, refers_to) -> bytes:
    """One compressed record: a response, or a revisit that leaves the payload out."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {len(payload)}\r\n\r\n"
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Target-URI": quote(url, safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is None:
        return _record(headers, http.encode() + payload)
    headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": IDENTICAL}
    return _record(headers, http.encode())


def _write_package(folder: str, records: Iterator[bytes], package_bytes: int) -> tuple[str, int]:
    """Fill one package up to its size bound; returns its path and number of records."""
    path = f"{folder}/{uuid.uuid4().hex}.zip"
    store, inner = _open(path)
    store.create_dir(inner.rpartition("/")[0], recursive=True)
    index, at = [], 0
    with store.open_output_stream(inner) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        with package.open(zipfile.ZipInfo(ARCHIVE), "w", force_zip64=True) as archive:
            for record in records:
                archive.write(record)
                index.append(json.dumps({"offset": at, "length": len(record)}))
                at += len(record)
                if at >= package_bytes:
                    break
        package.writestr(zipfile.ZipInfo(INDEX), "\n".join(index))
    return path, len(index)


def write_archives(
    pages: DataFrame, folder: str, min_bytes: int = 0, package_bytes: int = PACKAGE_BYTES
) -> DataFrame:
    """Write every page as a WARC record; returns the packages: path, n_records.

    Of pages with equal payloads of at least ``min_bytes``, the one with the largest
    page_id is a response and the others are revisits of it; rows that repeat its id
    are responses too.  Null payloads count as empty, null addresses as blank.
    A package is closed once its archive has ``package_bytes``; the next record opens another.
    Packages of a task that was run twice are left out of the returned table.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    named = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), payload.alias("payload"))
    named = named.withColumn("digest", F.sha1("payload"))
    kept = named.groupBy("digest").agg(F.max("page_id").alias("kept"))
    other = (F.length("payload") >= min_bytes) & ~F.col("page_id").eqNullSafe(F.col("kept"))
    joined = named.join(kept, "digest").select(
        "page_id",
        "url",
        F.when(other, F.col("kept")).alias("refers_to"),
        "payload",
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        records = (
            page_record(_number(page_id), url, bytes(payload), _number(refers_to))
            for batch in batches
            for page_id, url, refers_to, payload in batch.astype(
                {"page_id": "Int64", "refers_to": "Int64"}
            ).itertuples(index=False)
        )
        for first in records:
            # A generator in place of chain would close the records with the first full package.
            path, count = _write_package(folder, chain([first], records), package_bytes)
            yield pd.DataFrame({"path": [path], "n_records": [count]})

    return written(joined.mapInPandas(write, "path string, n_records long"), "packages")


def _number(value) -> int | None:
    return None if pd.isna(value) else int(value)


# ---------------------------------------------------------------- reading


def stored_members(package: BinaryIO, size: int) -> dict[str, tuple[int, int]]:
    """Where the stored members of a ZIP file begin, and their sizes.

    Reads the central directory, in its ZIP64 form where the file has one, and the
    local header of each member.  Compressed members are left out.
    """
    tail_at = max(0, size - (1 << 16) - 98)
    package.seek(tail_at)
    tail = package.read(size - tail_at)
    end = tail.rfind(END_RECORD)
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    length, start = struct.unpack_from("<LL", tail, end + 12)
    locator = end - 20
    if locator >= 0 and tail[locator : locator + 4] == LOCATOR_64:
        package.seek(struct.unpack_from("<Q", tail, locator + 8)[0])
        record = package.read(56)
        if record[:4] != END_RECORD_64:
            raise ValueError("the ZIP64 end record is not where its locator says")
        length, start = struct.unpack_from("<QQ", record, 40)
    package.seek(start)
    directory, at, found = package.read(length), 0, {}
    while at < len(directory):
        method = struct.unpack_from("<H", directory, at + 10)[0]
        packed, plain, n_name, n_extra, n_comment = struct.unpack_from("<LLHHH", directory, at + 20)
        offset = struct.unpack_from("<L", directory, at + 42)[0]
        name = directory[at + 46 : at + 46 + n_name].decode()
        extra = directory[at + 46 + n_name : at + 46 + n_name + n_extra]
        plain, packed, offset = _wide_fields(extra, [plain, packed, offset])
        if method == 0:
            package.seek(offset)
            local_name, local_extra = struct.unpack_from("<HH", package.read(30), 26)
            found[name] = (offset + 30 + local_name + local_extra, packed)
        at += 46 + n_name + n_extra + n_comment
    return found


def _wide_fields(extra: bytes, fields: list[int]) -> list[int]:
    """Replace the full 32-bit fields by those of the ZIP64 extra field, in order."""
    at = 0
    while at + 4 <= len(extra):
        kind, length = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            wide = iter(struct.unpack_from(f"<{length // 8}Q", extra, at + 4))
            return [next(wide) if f == FULL_32 else f for f in fields]
        at += 4 + length
    return fields


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in pairs}


def _page_number(name: str | None) -> int | None:
    digits = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def read_record(raw: bytes) -> dict:
    """Type, id, reference, payload size and digest of one compressed record.

    A response's payload is checked against its digest.
    """
    head, _, rest = gzip.decompress(raw).partition(b"\r\n\r\n")
    warc = _headers(head)
    http, _, payload = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")
    digest = warc["warc-payload-digest"].removeprefix("sha1:")
    size = int(_headers(http)["content-length"])
    if warc["warc-type"] == "response":
        if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest or len(payload) != size:
            raise ValueError(f"damaged record {warc['warc-record-id']}")
    return {
        "page_id": _page_number(warc["warc-record-id"]),
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": warc["warc-type"],
        "refers_to": _page_number(warc.get("warc-refers-to")),
    }


def read_archives(packages: DataFrame) -> DataFrame:
    """Every record of the packages in ``path``, fetched by its range of bytes."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch["path"]):
            store, inner = _open(path)
            with store.open_input_file(inner) as package:
                members = stored_members(package, package.size())
                start, length = members[INDEX]
                places = package.read_at(length, start).decode().split("\n")
                start, _ = members[ARCHIVE]
                for i in range(0, len(places), ROWS_AT_ONCE):
                    rows = [
                        read_record(package.read_at(place["length"], start + place["offset"]))
                        for place in map(json.loads, places[i : i + ROWS_AT_ONCE])
                    ]
                    yield pd.DataFrame(rows).astype({"page_id": "Int64", "refers_to": "Int64"})

    # A stated number of partitions keeps Spark from merging these few short rows into one task.
    return (
        packages.select("path")
        .repartitionByRange(max(1, packages.count()), "path")
        .mapInPandas(
            read,
            "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long",
        )
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and list the records that the archives hold."""
    packages = write_archives(read_table(spark, folder, "pages"), shared_path(spark, "archives"))
    return read_archives(packages)
