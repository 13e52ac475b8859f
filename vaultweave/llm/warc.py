"""Web archives (WARC 1.1): pages to records, records back to captures.

Archives are written and read by Spark itself, so they can lie in any store
that Spark reaches. A page becomes three records that name one another: the
request, the response (or a revisit, if its payload is already in the archive)
and metadata. Reading joins such records into one row per capture.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave.llm.tables import small
from vaultweave.operators.clusters import least_connected
from vaultweave.session import cut_lineage

_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORD = ("record_type string, record_id string, concurrent_to array<string>, refers_to string, target_uri string, date string, "
          "declared_digest string, payload_bytes long, payload_digest string, payload binary, fields string")

RECORD_COLUMNS = [c.split()[0] for c in RECORD.split(", ")]


def base32(digest: str) -> Column:
    """A column of SHA-1 digests in upper-case base 32, as archives give them: 5 hexadecimal digits make 4 of these."""
    parts = [F.conv(F.substring(digest, 5 * k + 1, 5), 16, 10).cast("int") for k in range(8)]
    return F.concat(*(F.substring(F.lit(_BASE32), F.shiftright(part, 15 - 5 * k).bitwiseAND(31) + 1, F.lit(1))
                      for part in parts for k in range(4)))


def _record(kind: str, record_id: Column, headers: dict[str, Column | None], block: Column, date: Column) -> Column:
    lines = [F.concat(F.lit(f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <"), record_id, F.lit(">\r\nWARC-Date: "), date, F.lit("\r\n"))]
    lines += [F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit("")) for name, value in headers.items()]
    return F.concat(*lines, F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit("\r\n\r\n"), block)


def write_pages(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "2000-01-01T00:00:00Z",
                compression: str = "gzip", rows_per_file: int = 12_000) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives into the new ``folder``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the smallest id is a response; the others are revisits that refer to it
    and carry no payload. A null html is empty; a null url leaves the target out.
    White space and control characters in a url are percent-encoded.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    url = F.regexp_replace(F.regexp_replace("url", r"[\x00-\x1F\x7F]", "%0A"), " ", "%20")
    keyed = pages.select("page_id", url.alias("url"), html.alias("html"), F.sha1(html).alias("_sha1"), F.octet_length(html).alias("_bytes"))
    first = cut_lineage(keyed.where(F.col("_bytes") >= least_bytes).groupBy("_sha1")
                        .agg(F.min("page_id").alias("_first"), F.count("*").alias("_n")).where("_n > 1").drop("_n"))
    keyed = keyed.join(small(first), "_sha1", "left").withColumn("_digest", base32("_sha1"))
    page = lambda column: F.concat(F.lit("urn:page:"), F.col(column).cast("string"))
    url, digest, stamp = F.col("url"), F.concat(F.lit("sha1:"), "_digest"), F.lit(date)
    capture = F.concat(F.lit("<"), page("page_id"), F.lit(">"))
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    response = _record("response", page("page_id"), {
        "WARC-Target-URI": url, "WARC-Payload-Digest": digest, "Content-Type": F.lit("application/http; msgtype=response")},
        F.concat(F.lit(http + "Content-Length: "), F.col("_bytes").cast("string"), F.lit("\r\n\r\n"), "html"), stamp)
    revisit = _record("revisit", page("page_id"), {
        "WARC-Target-URI": url, "WARC-Payload-Digest": digest, "WARC-Refers-To": F.concat(F.lit("<"), page("_first"), F.lit(">")),
        "WARC-Profile": F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "Content-Type": F.lit("application/http; msgtype=response")}, F.lit(http + "\r\n"), stamp)
    request = _record("request", F.concat(page("page_id"), F.lit(":request")), {
        "WARC-Target-URI": url, "WARC-Concurrent-To": capture, "Content-Type": F.lit("application/http; msgtype=request")},
        F.concat(F.lit("GET "), F.coalesce(F.nullif(F.regexp_extract(url, r"^[a-z]+://[^/]*(/.*)$", 1), F.lit("")), F.lit("/")),
                 F.lit(" HTTP/1.1\r\n\r\n")), stamp)
    metadata = _record("metadata", F.concat(page("page_id"), F.lit(":metadata")), {
        "WARC-Concurrent-To": capture, "Content-Type": F.lit("application/warc-fields")},
        F.concat(F.lit("payload-length: "), F.col("_bytes").cast("string"), F.lit("\r\n")), stamp)
    answer = F.when(F.col("page_id") > F.col("_first"), revisit).otherwise(response)
    # Two line breaks end a record: here, the text writer's line separator.
    (keyed.select(F.explode(F.array(request, answer, metadata)).alias("value")).write
     .option("lineSep", "\r\n\r\n").option("compression", compression).option("maxRecordsPerFile", rows_per_file).text(folder))


def parse_records(content: bytes) -> Iterator[dict]:
    """The records of one archive file, by the lengths they declare.

    The file may be plain, compressed as a whole or record by record; only the
    record at hand is held uncompressed.
    """
    stream = io.BytesIO(content)
    if content[:2] == b"\x1f\x8b":
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 16)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            if line.strip():
                raise ValueError("an archive record does not begin with its version")
            continue
        headers, concurrent = {}, []
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
            if name.strip().lower() == "warc-concurrent-to":
                concurrent.append(value.strip().strip("<>"))
        size = int(headers["content-length"])
        block = stream.read(size)
        if len(block) < size:
            raise ValueError("an archive ends within a record")
        http = headers.get("content-type", "").startswith("application/http")
        payload = block.partition(b"\r\n\r\n")[2] if http else block
        bare = lambda name: headers[name].strip("<>") if name in headers else None
        yield {"record_type": headers.get("warc-type"), "record_id": bare("warc-record-id"), "concurrent_to": concurrent,
               "refers_to": bare("warc-refers-to"), "target_uri": headers.get("warc-target-uri"), "date": headers.get("warc-date"),
               "declared_digest": headers.get("warc-payload-digest", "").removeprefix("sha1:") or None, "payload_bytes": len(payload),
               "payload_digest": b32encode(hashlib.sha1(payload).digest()).decode(), "payload": payload,
               "fields": block.decode("utf-8", "replace") if headers.get("content-type") == "application/warc-fields" else None}


def read_records(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives in ``folder``; without ``payloads``, that column is null.

    A file is read whole by one task, so it may have 2 GB at most, as archives
    usually do.
    """
    fields = [("payload_bytes", pa.int64()), ("payload", pa.binary()), ("concurrent_to", pa.list_(pa.string()))]
    schema = pa.schema([(c.split()[0], dict(fields).get(c.split()[0], pa.string())) for c in RECORD.split(", ")])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, held = [], 0
                for record in parse_records(content.as_py()):
                    held += record["payload_bytes"] if payloads else 100
                    rows.append(record if payloads else record | {"payload": None})
                    if held > 8 << 20 or len(rows) >= 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(parse, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: ``capture_id`` and its ``request``, ``answer`` and ``metadata`` records, nested.

    Records of one capture name one another in ``concurrent_to``, in either
    direction and also through further records. ``capture_id`` is the answer's
    id, or that of another record if there is none. A part that is missing is
    null; of several, the greatest is kept, so repeated records count once.
    Records about the archive itself (``warcinfo``) belong to no capture.
    """
    records = records.where("record_type IS DISTINCT FROM 'warcinfo'").withColumn("link", F.get("concurrent_to", F.lit(0)))
    links = cut_lineage(records.select(F.col("record_id").alias("a"), F.explode("concurrent_to").alias("b")).where("a != b"))
    # Mostly, requests and metadata name their answer and nothing leads further.
    several = links.groupBy("a").count().where("count > 1").select("a").union(links.join(links.select(F.col("b").alias("a")), "a", "left_semi").select("a"))
    if several.isEmpty():
        grouped = records.withColumn("capture", F.coalesce("link", "record_id"))
    else:
        heads = least_connected(links).select(F.col("node").alias("record_id"), "head")
        grouped = records.join(heads, "record_id", "left").withColumn("capture", F.coalesce("head", "record_id"))

    def part(*kinds: str) -> Column:
        kept = [c for c in RECORD_COLUMNS if c != "concurrent_to"]
        return F.max(F.when(F.col("record_type").isin(*kinds), F.struct(*kept)))

    captures = grouped.groupBy("capture").agg(
        part("request").alias("request"), part("response", "revisit", "resource").alias("answer"), part("metadata").alias("metadata"))
    return captures.select(F.coalesce("answer.record_id", "capture").alias("capture_id"), "request", "answer", "metadata")
