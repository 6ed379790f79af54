"""WARC archives of pages, with an index that is read before any archive is.

Each record is a gzip member of its own. The index has its file, offset,
length, URL and digest, so that selected records can be read by sorted byte
ranges; ranges that lie close together are read at once.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.batches import small_batches
from souk.llm.files import new_file, open_store
from souk.llm.scratch import written

FILE_BYTES = 1 << 28
GAP_BYTES = 1 << 16
READ_BYTES = 1 << 23

INDEX = "folder string, file string, offset long, length long, url string, digest string, record_type string, page_id long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}:{digest}').urn}>"


def _record(page_id: int | None, url: str | None, payload: bytes, first_id: int | None, revisit: bool, date: str) -> tuple[bytes, str]:
    digest = payload_digest(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if url is not None:
        head["WARC-Target-URI"] = quote(url, safe="%/:?#[]@!$&'()*+,;=~")
        head["X-Page-URL"] = quote(url, safe="")
    if page_id is not None:
        head["X-Page-ID"] = str(page_id)
    if revisit:
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        head["WARC-Refers-To"] = _record_id(first_id, digest)
        head["X-Refers-To-Page-ID"] = str(first_id)
    block = http if revisit else http + payload
    head["Content-Length"] = str(len(block))
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush(), digest


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Writes a record for every row of ``pages`` and returns the index.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one
    with the smallest ``page_id`` is a response that the others revisit. A
    missing html is an empty payload. Repeated rows of that page are responses
    too. A page without an id revisits one that has an id, if any. A missing
    url is left out. An empty table gives an empty index. Other columns are
    ignored.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html"), F.lit(""))
    keyed = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("html"), F.sha1(payload.cast("binary")).alias("sha1"))
    firsts = keyed.where(F.octet_length("html") >= least_bytes).groupBy("sha1").agg(F.min("page_id").alias("first_id"))
    revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    roles = keyed.join(firsts, "sha1", "left").select("page_id", "url", "html", "first_id", revisit.alias("revisit"))
    schema = pa.schema([(n, pa.int64() if n in ("offset", "length", "page_id") else pa.string()) for n in (x.split()[0] for x in INDEX.split(", "))])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, out, offset = None, None, 0
        for batch in small_batches(batches, "html"):
            rows = []
            for row in batch.to_pylist():
                if out is None:
                    (name, out), offset = new_file(folder, ".warc.gz"), 0
                record, digest = _record(row["page_id"], row["url"], row["html"].encode(), row["first_id"], row["revisit"], date)
                out.write(record)
                rows.append({"folder": folder, "file": name, "offset": offset, "length": len(record), "url": row["url"], "digest": digest, "record_type": "revisit" if row["revisit"] else "response", "page_id": row["page_id"]})
                offset += len(record)
                if offset >= FILE_BYTES:
                    out.close()
                    out = None
            yield pa.RecordBatch.from_pylist(rows, schema)
        if out is not None:
            out.close()

    return written(roles.mapInArrow(write, INDEX), "warc-index")


def _parse(member: bytes) -> dict:
    data = zlib.decompress(member, 31)
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    length = next(int(x.split(b": ")[1]) for x in http.split(b"\r\n") if x.startswith(b"Content-Length"))
    number = lambda name: int(fields[name]) if fields.get(name, "None") != "None" else None
    return {
        "page_id": number("X-Page-ID"),
        "record_type": fields["WARC-Type"],
        "refers_to": number("X-Refers-To-Page-ID"),
        "payload_bytes": length if revisit else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"][5:] if revisit else payload_digest(payload),
        "payload": None if revisit else payload,
    }


def _reads(rows: list[dict]) -> Iterator[list[dict]]:
    """Runs of records, in order, that one read covers."""
    run = []
    for row in rows:
        if run and (row["file"] != run[-1]["file"] or row["offset"] - run[-1]["offset"] - run[-1]["length"] > GAP_BYTES or row["offset"] + row["length"] - run[0]["offset"] > READ_BYTES):
            yield run
            run = []
        run.append(row)
    if run:
        yield run


def read_records(index: DataFrame) -> DataFrame:
    """The records that the rows of an index name, with their payloads.

    A revisit has no payload of its own; its size and digest are those of the
    full payload. Select rows of the index first to read only those.
    """
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(n, kinds[t]) for n, t in (x.split() for x in RECORDS.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            for run in _reads(batch.to_pylist()):
                if run[0]["file"] != name:
                    store, path = open_store(run[0]["folder"])
                    name, file = run[0]["file"], store.open_input_file(f"{path}/{run[0]['file']}")
                begin = run[0]["offset"]
                data = memoryview(file.read_at(run[-1]["offset"] + run[-1]["length"] - begin, begin))
                at = lambda row: data[row["offset"] - begin : row["offset"] - begin + row["length"]]
                yield pa.RecordBatch.from_pylist([_parse(at(row)) | {"url": row["url"]} for row in run], schema)

    places = index.select("folder", "file", "offset", "length", "url")
    return places.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset").mapInArrow(read, RECORDS)
