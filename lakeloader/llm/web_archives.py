"""Web pages as WARC records in ZIP packages, and back.

A package holds two stored members: the records, each compressed on its own, and
an index with the place of every record. Reading takes the packages' directories
and indexes and fetches ranges of records; nothing is unpacked to disk.

Of records with one payload of at least ``REVISIT_BYTES`` bytes, that of the
smallest page id holds the payload (``response``) and the others refer to it
(``revisit``). A null payload counts as empty. Rows with the holder's own id and
payload are responses too; rows without an id refer to the holder, if any row
has an id.

A task that runs again writes a package of another name. Only packages listed in
the saved table of finished ones are read.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import io
import json
import re
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloader.llm.frames import read_table, saved, sized
from lakeloader.llm.zip_archives import read_range, stored_members
from lakeloader.sources.workspace import run_folder

REVISIT_BYTES = 100
PACKAGE_BYTES = 32 * 1024 * 1024
READ_BYTES = 4 * 1024 * 1024
RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNSAFE = re.compile(r"[\x00-\x20\x7f-￿\U00010000-\U0010ffff]")


def _header(lines: list[tuple[str, object]], first: str) -> bytes:
    return "\r\n".join([first, *(f"{k}: {v}" for k, v in lines if v is not None), "", ""]).encode("ascii")


def _page_urn(page_id: int | None) -> str | None:
    return None if page_id is None else f"<urn:page:{page_id}>"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One WARC record. A revisit keeps the HTTP header with the payload's length."""
    http = _header([("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))], "HTTP/1.1 200 OK")
    block = http if revisit else http + payload
    uri = UNSAFE.sub(lambda m: "".join(f"%{b:02X}" for b in m[0].encode("utf-8", "replace")), url) if url else None
    return _header([
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest}')}>"),
        ("WARC-Concurrent-To", _page_urn(page_id)),
        ("WARC-Date", date),
        ("WARC-Target-URI", uri),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("WARC-Profile", SAME_PAYLOAD if revisit else None),
        ("WARC-Refers-To", _page_urn(refers_to)),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(block)),
    ], "WARC/1.1") + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Page, type, reference, and payload (None for revisits) of a record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("ascii").split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    length = dict(line.split(": ", 1) for line in http.decode("ascii").split("\r\n")[1:])["Content-Length"]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if not revisit and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"payload of record {fields['WARC-Record-ID']} is damaged")
    pages = [fields.get(k, "<urn:page:>").removeprefix("<urn:page:")[:-1] for k in ("WARC-Concurrent-To", "WARC-Refers-To")]
    page, refers_to = (int(p) if p else None for p in pages)
    return {
        "page_id": page, "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"], "refers_to": refers_to,
        "payload_bytes": int(length), "payload_digest": digest, "payload": None if revisit else payload,
    }


class _Package:
    """A package being written."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.wacz"
        system, path = fs.FileSystem.from_uri(self.path)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        self.file = system.open_output_stream(path)
        self.zip = zipfile.ZipFile(io.BufferedWriter(_Sequential(self.file), 1 << 20), "w", zipfile.ZIP_STORED)
        self.records = self.zip.open(RECORDS, "w", force_zip64=True)
        self.index, self.at = [], 0

    def add(self, data: bytes) -> None:
        packed = gzip.compress(data, compresslevel=1, mtime=0)
        self.records.write(packed)
        self.index.append((self.at, len(packed)))
        self.at += len(packed)

    def close(self) -> tuple[str, int]:
        self.records.close()
        self.zip.writestr(INDEX, "".join(json.dumps({"offset": o, "length": n}) + "\n" for o, n in self.index))
        raw = self.zip.fp
        self.zip.close()
        raw.flush()
        self.file.close()
        return self.path, len(self.index)


class _Sequential(io.RawIOBase):
    """An Arrow output stream as a Python file that can't seek."""

    def __init__(self, stream):
        self.stream = stream

    def writable(self) -> bool:
        return True

    def write(self, data) -> int:
        self.stream.write(bytes(data))
        return len(data)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for every row of ``pages`` (page_id, url, html) into
    packages under ``folder``, a URI that all executors reach. Returns the saved
    table of packages: path, n_records."""
    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    digest = F.sha2(payload, 256).alias("digest")
    large = F.octet_length(F.col("html")) >= REVISIT_BYTES
    repeated = pages.where(large).select("page_id", digest).groupBy("digest").agg(F.min("page_id").alias("holder"), F.count("*").alias("n"))
    holders = saved(repeated.where("n > 1 and holder is not null").drop("n"), "payload_holders")
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        package, done = None, []
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "digest", "holder"))):
                page, url, html, digest, holder = row
                package = package or _Package(folder)
                revisit = holder is not None and holder != page
                body = (html or "").encode("utf-8", "replace")
                package.add(record(page, url, body, digest, holder if revisit else None, revisit, date))
                if package.at >= PACKAGE_BYTES:
                    done.append(package.close())
                    package = None
        if package:
            done.append(package.close())
        paths, counts = [p for p, _ in done], [n for _, n in done]
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(counts, pa.int64())], ["path", "n_records"])

    rows = pages.select("page_id", "url", "html", digest).join(sized(holders), "digest", "left")
    return saved(rows.mapInArrow(write, "path string, n_records bigint"), "archive_list")


FIELDS = {
    "page_id": ("bigint", pa.int64()), "url": ("string", pa.string()), "record_type": ("string", pa.string()),
    "refers_to": ("bigint", pa.int64()), "payload_bytes": ("bigint", pa.int64()),
    "payload_digest": ("string", pa.string()), "payload": ("binary", pa.binary()),
}


def read_packages(path: str) -> Iterator[list[dict]]:
    """The records of a package, in portions that were read as one range."""
    system, local = fs.FileSystem.from_uri(path)
    with system.open_input_file(local) as f:
        members = stored_members(f, f.size())
        base = members[RECORDS].offset
        places = [json.loads(line) for line in read_range(f, *members[INDEX]).splitlines()]
        i = 0
        while i < len(places):
            start, end, j = places[i]["offset"], places[i]["offset"], i
            while j < len(places) and places[j]["offset"] == end and (j == i or end - start < READ_BYTES):
                end += places[j]["length"]
                j += 1
            data = memoryview(read_range(f, base + start, end - start))
            yield [parse_record(gzip.decompress(data[p["offset"] - start :][: p["length"]])) for p in places[i:j]]
            i = j


def read_archives(packages: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of all ``packages`` (column path), one row each; without
    ``payloads`` only what describes them."""
    fields = {k: v for k, v in FIELDS.items() if payloads or k != "payload"}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                for rows in read_packages(path):
                    yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, (_, t) in fields.items()], list(fields))

    spread = packages.select("path").repartition(max(1, packages.count()), "path")
    return spread.mapInArrow(read, ", ".join(f"{k} {ddl}" for k, (ddl, _) in fields.items()))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to archives and return what the archives say of each."""
    folder = run_folder(spark, "web_archives")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    packages = write_archives(read_table(spark, source_dir, "pages"), folder)
    return read_archives(packages, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
