"""Write web pages to WARC archives and assemble captures from archives.

A capture is three records: the response with the page, or a revisit that names
an earlier response with the same payload; the request; and metadata about the
capture.  The last two name the first in ``WARC-Concurrent-To``.  Reading joins
them again through these identifiers, in whichever file each record lies, and
gives one nested row per capture.

Archives are plain ``WARC/1.1`` records, written by Spark's text writer with the
end of a record as the line separator, so a lost task leaves no partial file.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tablelearn.workspace import new_folder

END = "\r\n\r\n"
#: About how large one archive gets: each is read by one task, in memory.
ARCHIVE_BYTES = 16 << 20
RECORDS_PER_CAPTURE = 3
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = (
    "id string, type string, uri string, date string, concurrent_to array<string>, refers_to string, "
    "payload_bytes bigint, payload_digest string, method string, fields map<string,string>, payload binary"
)


def base32_sha1(text: Column) -> Column:
    """The SHA-1 of a text's UTF-8 bytes in base 32, as archives state it."""
    digest = F.sha1(text.cast("binary"))
    # Five hexadecimal digits are twenty bits, and so four digits of base 32.
    parts = [F.lpad(F.conv(F.substring(digest, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: str | Column, record_id: Column, headers: dict[str, Column | str], block: Column) -> Column:
    """One record without its end; headers that are null are left out."""
    headers = {"WARC-Type": kind, "WARC-Record-ID": record_id, **headers, "Content-Length": F.octet_length(block).cast("string")}
    lines = [F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value) for name, value in headers.items()]
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit(END), block)


def _urn(*parts: Column) -> Column:
    """A record's identifier, always the same for the same parts."""
    digest = F.md5(F.to_json(F.struct(*parts)).cast("binary"))
    groups = [F.substring(digest, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *groups), F.lit(">"))


def write_archives(
    pages: DataFrame,
    path: str,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    least_revisit_bytes: int = 0,
    compression: str = "gzip",
) -> None:
    """Write every row of ``pages`` as a capture to new archives in ``path``.

    Of captures with equal payloads of at least ``least_revisit_bytes``, that
    with the largest id is the response and the others revisit it.  A null page
    is an empty one, a null address is empty, and a null id comes before all
    others.  Rows equal in id, address and page are one capture.  An empty table
    gives archives without records.  Each archive is one gzip stream; give
    ``compression="none"`` for readers that seek single records.
    """
    url = F.coalesce(F.col(url_column), F.lit(""))
    rows = pages.select(
        F.col(id_column).alias("key"),
        F.regexp_replace(F.regexp_replace(url, "\r", "%0D"), "\n", "%0A").alias("uri"),
        F.coalesce(F.col(html_column), F.lit("")).alias("html"),
    ).withColumns({"digest": base32_sha1(F.col("html")), "bytes": F.octet_length("html")})
    own = _urn(F.lit("response"), F.col("key"), F.col("uri"), F.col("digest"))

    # Only payloads that occur again, so this table is often small enough for Spark to send it to all tasks.
    groups = rows.groupBy("digest", "bytes").agg(
        F.count("*").alias("n"), F.max(F.struct("key", "uri")).alias("last"), F.sum("bytes").alias("all_bytes")
    )
    known = new_folder(pages.sparkSession, "known-payloads")
    groups.write.parquet(known)
    groups = pages.sparkSession.read.parquet(known)
    n, total = groups.agg(F.sum("n"), F.sum("all_bytes")).first()
    again = groups.filter((F.col("n") > 1) & (F.col("bytes") >= least_revisit_bytes))
    again = again.select("digest", F.struct("last.key", "last.uri").alias("last"))

    rows = rows.join(again, "digest", "left")
    first = _urn(F.lit("response"), F.col("last.key"), F.col("last.uri"), F.col("digest"))
    revisit = F.col("last").isNotNull() & (own != first)
    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    common = {"WARC-Target-URI": F.col("uri"), "WARC-Date": F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'")}
    head = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes").cast("string"), F.lit(END)
    )
    response = _record(
        F.when(revisit, "revisit").otherwise("response"),
        own,
        common
        | {
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
            "WARC-Profile": F.when(revisit, SAME_PAYLOAD),
            "WARC-Refers-To": F.when(revisit, first),
            "Content-Type": "application/http; msgtype=response",
        },
        F.concat(head, F.when(revisit, "").otherwise(F.col("html"))),
    )
    request = _record(
        "request",
        _urn(F.lit("request"), F.col("key"), F.col("uri"), F.col("digest")),
        common | {"WARC-Concurrent-To": own, "Content-Type": "application/http; msgtype=request"},
        F.concat(F.lit("GET "), "uri", F.lit(" HTTP/1.1"), F.lit(END)),
    )
    metadata = _record(
        "metadata",
        _urn(F.lit("metadata"), F.col("key"), F.col("uri"), F.col("digest")),
        common | {"WARC-Concurrent-To": own, "Content-Type": "application/warc-fields"},
        F.coalesce(F.concat(F.lit(f"{id_column}: "), F.col("key").cast("string"), F.lit("\r\n")), F.lit("")),
    )
    per_file = max(1, int(ARCHIVE_BYTES * (n or 1) / max(total or 1, 1))) * RECORDS_PER_CAPTURE
    records = rows.select(F.explode(F.array(response, request, metadata)).alias("value"))
    records.write.option("maxRecordsPerFile", min(per_file, 1_000_000)).text(path, compression=compression, lineSep=END)


def _headers(lines: list[bytes]) -> list[tuple[str, str]]:
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines if b":" in line)
    return [(name.strip().lower(), value.strip()) for name, _, value in pairs]


def parse_archive(content: bytes) -> Iterator[dict]:
    """The records of an archive, packed with gzip or not, as :data:`RECORD`.

    Lengths come from the headers, so a page may hold anything, also the text
    of other records.  An incomplete last record is left out.
    """
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    at = content.find(b"WARC/")
    while at >= 0:
        start = content.find(b"\r\n\r\n", at) + 4
        if start < 4:
            return
        pairs = _headers(content[at:start].split(b"\r\n")[1:])
        headers = dict(reversed(pairs))
        length = headers.get("content-length", "")
        end = start + int(length) if length.isdigit() else len(content) + 1
        if end > len(content):
            return
        block, kind = content[start:end], headers.get("warc-type")
        record = {
            "id": headers.get("warc-record-id"),
            "type": kind,
            "uri": headers.get("warc-target-uri"),
            "date": headers.get("warc-date"),
            "concurrent_to": [value for name, value in pairs if name == "warc-concurrent-to"],
            "refers_to": headers.get("warc-refers-to"),
        }
        if kind in ("response", "revisit", "request") and headers.get("content-type", "").startswith("application/http"):
            head, _, payload = block.partition(b"\r\n\r\n")
            lines = head.split(b"\r\n")
            if kind == "request":
                record["method"] = lines[0].split(b" ")[0].decode("ascii", "replace")
            elif kind == "response":
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                record |= {"payload": payload, "payload_bytes": len(payload), "payload_digest": digest}
            else:
                length = dict(_headers(lines[1:])).get("content-length", "")
                record |= {
                    "payload_bytes": int(length) if length.isdigit() else None,
                    "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                }
        elif headers.get("content-type") == "application/warc-fields":
            record["fields"] = dict(_headers(block.split(b"\r\n")))
        yield record
        at = content.find(b"WARC/", end)


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives in ``path``, as :data:`RECORD`; without
    ``payloads`` only their lengths and digests.  Archives may have 2 GB."""
    schema = spark.createDataFrame([], RECORD).schema
    if not payloads:
        schema = schema[:-1]
    names = schema.names
    kinds = [to_arrow_type(field.dataType) for field in schema]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pack(rows: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r.get(c) for r in rows], kind) for c, kind in zip(names, kinds)], names=names)

        for batch in batches:
            for content in batch.column(0):
                rows: list[dict] = []
                for record in parse_archive(content.as_py()):
                    rows.append(record)
                    if len(rows) == 1000:
                        yield pack(rows)
                        rows = []
                yield pack(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(apply, schema)


def assemble_captures(records: DataFrame) -> DataFrame:
    """``(id, uri, date, response, request, metadata)`` per response or revisit.

    A request or metadata record belongs to a capture when one of the two names
    the other as concurrent; of several, that with the smallest identifier
    counts.  Those of no capture are left out, as are other types of record.
    Repeated records are one.
    """
    answers = records.filter(F.col("type").isin("response", "revisit"))
    links = answers.select(F.col("id").alias("capture"), F.explode(F.array_union(F.array("id"), "concurrent_to")).alias("link"))
    others = records.filter(F.col("type").isin("request", "metadata")).select(
        "type", "id", "method", "fields", F.explode(F.array_union(F.array("id"), "concurrent_to")).alias("link")
    )

    def least(kind: str, *columns: str) -> Column:
        return F.min_by(F.struct("id", *columns), F.when(F.col("type") == kind, F.col("id"))).alias(kind)

    others = others.join(links, "link").groupBy("capture").agg(least("request", "method"), least("metadata", "fields"))
    facts = [c for c in ("type", "payload_bytes", "payload_digest", "refers_to", "payload") if c in records.columns]
    captures = answers.groupBy("id").agg(F.first(F.struct("uri", "date", F.struct(*facts).alias("response"))).alias("answer"))
    captures = captures.join(others, F.col("id") == F.col("capture"), "left")
    return captures.select("id", "answer.*", "request", "metadata")
