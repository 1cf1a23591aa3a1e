"""Web pages written to and read from WARC archives.

Each page is one transaction of three records: the request, the response (or a revisit,
if an earlier page had the same payload) and metadata. The request and the metadata name
the response in ``WARC-Concurrent-To``, and reading joins them again over it.

Archives are written by Spark's text writer with the record separator of the format as
line separator, so any store and commit protocol works. Compressed files hold one gzip
stream each; unpacked, they are plain WARC files.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

END = b"\r\n\r\n"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Archives are read whole by one task each; so many records go to a file.
RECORDS_PER_FILE = 6000


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(kind: str, identity: str, url: str, date: str, block: bytes, content_type: str, **more: str) -> str:
    """One record without its closing separator. Names in ``more`` have ``_`` for ``-``."""
    fields = {"WARC-Type": kind, "WARC-Record-ID": identity, "WARC-Date": date, "WARC-Target-URI": url, "Content-Type": content_type,
              **{"WARC-" + name.replace("_", "-"): value for name, value in more.items()}, "Content-Length": len(block)}
    return "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n" + block.decode("utf-8")


def write_archives(pages: DataFrame, folder: str, date: str, least_bytes: int = 0, id_column: str = "page_id", url_column: str = "url",
                   payload_column: str = "html", compression: str = "gzip") -> None:
    """Writes one transaction per row of ``pages``.

    Of rows with equal payloads of at least ``least_bytes`` bytes, those with the
    smallest id are responses and the others revisit it; repeated rows with that
    smallest id are responses alike. A null payload is an empty one. A row with a
    null id revisits a page that has one, else it is a response. A null URL is
    written as ``about:blank``, and characters that a header can't hold are
    percent-encoded. Other columns aren't read; an empty table gives no records.
    """
    rows = pages.select(F.col(id_column).cast("long").alias("page"), F.col(url_column).alias("url"), F.coalesce(payload_column, F.lit("")).alias("payload"))
    rows = rows.withColumn("sha", F.sha1(F.col("payload").cast("binary")))
    firsts = (rows.where(F.octet_length("payload") >= least_bytes).groupBy("sha").agg(F.min("page").alias("first"), F.count("*").alias("pages"))
              .where("pages > 1").select("sha", "first"))
    rows = rows.join(firsts, "sha", "left").drop("sha").withColumn("refers_to", F.expr("case when not (first <=> page) then first end")).drop("first")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                texts = []
                for row in batch.slice(start, 256).to_pylist():
                    main, request, metadata = (f"<urn:uuid:{uuid.uuid4()}>" for _ in range(3))
                    url = quote(row["url"] or "about:blank", safe="!#$%&'()*+,/:;=?@[]~")
                    try:
                        parts = urlsplit(url)
                        host, target = parts.netloc, (parts.path or "/") + ("?" + parts.query if parts.query else "")
                    except ValueError:  # brackets that hold no address
                        host, target = "", url
                    payload, first = row["payload"].encode(), row["refers_to"]
                    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
                    sha, http = "sha1:" + digest(payload), "application/http; msgtype="
                    texts.append(record("request", request, url, date, f"GET {target} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode(), http + "request", Concurrent_To=main))
                    if first is None:
                        texts.append(record("response", main, url, date, head + payload, http + "response", Payload_Digest=sha))
                    else:
                        texts.append(record("revisit", main, url, date, head, http + "response", Payload_Digest=sha, Profile=IDENTICAL))
                    known = {"page-id": row["page"], "payload-length": len(payload), "refers-to-page": first}
                    texts.append(record("metadata", metadata, url, date, "".join(f"{k}: {v}\r\n" for k, v in known.items() if v is not None).encode(),
                                        "application/warc-fields", Concurrent_To=main))
                yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], names=["value"])

    (rows.mapInArrow(records, "value string").write.option("lineSep", END.decode()).option("maxRecordsPerFile", RECORDS_PER_FILE)
     .option("compression", compression).text(folder))


def parse(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of every record, plain or gzip-compressed, in one stream or many."""
    if archive[:2] == b"\x1f\x8b":
        plain = []
        while archive:
            stream = zlib.decompressobj(31)
            plain.append(stream.decompress(archive))
            archive = stream.unused_data
        archive = b"".join(plain)
    at = 0
    while at < len(archive):
        body = archive.index(END, at) + len(END)
        lines = archive[at:body].decode("utf-8").split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:] if line)}
        at = body + int(fields["content-length"])
        yield fields, archive[body:at]
        at += len(END)


def read_records(spark: SparkSession, folder: str, payloads: bool = False) -> DataFrame:
    """``(record_id, type, concurrent_to, url, fields, payload_bytes, payload_digest, payload)`` of every record.

    ``fields`` holds what a metadata record states. Size and digest of responses are
    taken from the stored payload itself, which is returned only if ``payloads`` is set.
    """
    schema = pa.schema([("record_id", pa.string()), ("type", pa.string()), ("concurrent_to", pa.string()), ("url", pa.string()),
                        ("fields", pa.map_(pa.string(), pa.string())), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows: list[dict] = []
                for head, block in parse(content.as_py()):
                    kind, payload, fields = head["warc-type"], None, None
                    if kind == "response":
                        payload = block.partition(END)[2]
                    elif kind == "metadata":
                        fields = [tuple(line.split(": ", 1)) for line in block.decode("utf-8").split("\r\n") if line]
                    rows.append({"record_id": head["warc-record-id"], "type": kind, "concurrent_to": head.get("warc-concurrent-to"), "url": head.get("warc-target-uri"),
                                 "fields": fields, "payload_bytes": None if payload is None else len(payload),
                                 "payload_digest": head.get("warc-payload-digest", "").removeprefix("sha1:") or None if payload is None else digest(payload),
                                 "payload": payload if payloads else None})
                    if len(rows) == 512:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(
        records, "record_id string, type string, concurrent_to string, url string, fields map<string,string>, payload_bytes long, payload_digest string, payload binary")


def assemble(records: DataFrame) -> DataFrame:
    """One row per capture: ``(record_id, url, response, request, metadata)``, the last three nested.

    A capture without a request or metadata has null there. Requests and metadata of
    captures that aren't in ``records`` are left out.
    """
    mains = records.where("type in ('response', 'revisit')").select("record_id", "url", F.struct("type", "payload_bytes", "payload_digest", "payload").alias("response"))
    others = records.where("type in ('request', 'metadata') and concurrent_to is not null").groupBy(F.col("concurrent_to").alias("record_id")).agg(
        F.max(F.when(F.col("type") == "request", F.struct(F.col("record_id").alias("record_id")))).alias("request"),
        F.max_by(F.struct(F.col("record_id").alias("record_id"), "fields"), F.when(F.col("type") == "metadata", F.col("record_id"))).alias("metadata"))
    return mains.join(others, "record_id", "left")
