"""WARC archives of web pages, with an index that makes any record one ranged read away.

Every task writes an archive of its own, each record a gzip member, and hands on the index: where
each record lies, its URL and its payload's digest. Only what the index names counts, so files that
a lost task left behind are never read. Reading sorts the wanted records by archive and offset and
fetches neighbours together.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from hashlib import sha256
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racetables.session import new_work_dir

SMALLEST_SHARED = 100
READ_SPAN = 32 << 20
READ_AT_ONCE = 8 << 20
GAP = 64 << 10
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, url string, archive string, offset long, length long, payload_digest string, record_type string"


def _store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path) if path.startswith("file:") else path)


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One record as a gzip member. A revisit holds the answer's header without its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}"]
    if url:
        head.append("WARC-Target-URI: " + quote(url, safe="%/:?#[]@!$&'()*+,;=~"))
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT}"]
    head += [f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + block + b"\r\n\r\n") + packer.flush()


def parse_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """The headers of a record, those of the answer in it included, and its payload. Raises
    ValueError when a whole payload doesn't match its digest."""
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    fields |= {"HTTP-" + k: v for k, v in (line.split(": ", 1) for line in http.decode().split("\r\n")[1:])}
    if fields["WARC-Type"] == "response" and fields["WARC-Payload-Digest"] != "sha256:" + sha256(payload).hexdigest():
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} doesn't match its digest")
    return fields, payload


def with_revisits(pages: DataFrame) -> DataFrame:
    """Add payload_digest and refers_to to ``pages`` (page_id, html). Of pages with the same
    payload of at least 100 bytes, all but the one with the smallest page_id refer to that one."""
    digest = F.sha2(F.coalesce("html", F.lit("")).cast("binary"), 256)
    pages = pages.select("page_id", "url", "html").withColumn("payload_digest", digest)
    sizes = pages.where(F.octet_length("html") >= SMALLEST_SHARED).groupBy("payload_digest", "page_id").agg(F.lit(1).alias("one"))
    firsts = sizes.groupBy("payload_digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    later = sizes.join(firsts, "payload_digest").where(~F.col("page_id").eqNullSafe(F.col("first_id")))
    later = later.select(F.col("page_id").alias("_id"), F.col("payload_digest").alias("_digest"), F.col("first_id").alias("refers_to"))
    match = F.col("page_id").eqNullSafe(F.col("_id")) & (F.col("payload_digest") == F.col("_digest"))
    return pages.join(later, match, "left").drop("_id", "_digest")


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html) under ``folder``, and return
    the stored index. Null html is an empty payload; a null url is left out."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        store.create_dir(root)
        name, offset, file = f"pages-{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            rows = []
            for row in range(batch.num_rows):
                page_id, url, html, digest, refers_to = (column[row].as_py() for column in batch.columns)
                revisit = refers_to is not None
                record = warc_record(page_id, url, (html or "").encode(), digest, refers_to, revisit, date)
                file = file or store.open_output_stream(f"{root}/{name}", compression=None)
                file.write(record)
                rows.append((page_id, url, f"{folder}/{name}", offset, len(record), digest, "revisit" if revisit else "response"))
                offset += len(record)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()), strict=True)], names=[x.split()[0] for x in INDEX.split(", ")])
        if file:
            file.close()

    ready = with_revisits(pages).select(F.col("page_id").cast("long"), "url", "html", "payload_digest", F.col("refers_to").cast("long"))
    ready.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def read_records(index: DataFrame, payloads: bool = True) -> DataFrame:
    """Read the records that ``index`` names: page_id, url, payload_bytes, payload_digest,
    record_type, refers_to and payload (null for revisits, left out with ``payloads=False``)."""

    def page(urn: str | None) -> int | None:
        number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number not in ("", "None") else None

    def spans(rows: list[dict]) -> Iterator[tuple[str, list[dict]]]:
        run: list[dict] = []
        for row in rows:
            if run and (row["archive"] != run[0]["archive"] or row["offset"] > run[-1]["offset"] + run[-1]["length"] + GAP or row["offset"] + row["length"] - run[0]["offset"] > READ_AT_ONCE):
                yield run[0]["archive"], run
                run = []
            run.append(row)
        if run:
            yield run[0]["archive"], run

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, file = None, None
        for batch in batches:
            for name, run in spans(batch.to_pylist()):
                if name != archive:
                    store, path = _store(name)
                    archive, file = name, store.open_input_file(path)
                start = run[0]["offset"]
                data = file.read_at(run[-1]["offset"] + run[-1]["length"] - start, start)
                found = []
                for row in run:
                    fields, payload = parse_record(data[row["offset"] - start : row["offset"] - start + row["length"]])
                    revisit = fields["WARC-Type"] == "revisit"
                    found.append({
                        "page_id": page(fields["WARC-Record-ID"]), "url": row["url"], "payload_bytes": int(fields["HTTP-Content-Length"]),
                        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"), "record_type": fields["WARC-Type"],
                        "refers_to": page(fields.get("WARC-Refers-To")), "payload": None if revisit else payload,
                    })
                yield pa.RecordBatch.from_pylist(found, schema=out)

    out = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), *([("payload", pa.binary())] if payloads else [])])
    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long" + (", payload binary" if payloads else "")
    wanted = index.select("url", "archive", "offset", "length").repartition("archive", F.floor(F.col("offset") / READ_SPAN))
    return wanted.sortWithinPartitions("archive", "offset").mapInArrow(read, schema)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and read every record back."""
    index = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), new_work_dir(spark, "warc"))
    return read_records(index, payloads=False)
