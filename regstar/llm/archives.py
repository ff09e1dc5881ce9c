"""Convert legacy ARC web archives to WARC, and read WARC back."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_REVISIT_BYTES = 1_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Header fields of an ARC record, by the version that the archive's first
# record declares. A header line has them separated by single spaces.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "content_type", "length"),
    b"2": ("url", "ip", "date", "content_type", "result", "checksum", "location", "offset", "filename", "length"),
}
ARC_SCHEMA = (
    "record_id string, url string, ip string, date string, content_type string, "
    "http_headers string, payload_digest string, payload_bytes bigint, block binary"
)
WARC_SCHEMA = (
    "record_id string, type string, url string, date string, refers_to string, "
    "http_headers string, payload_sha1 string, payload_bytes bigint, block binary"
)


def _plain(content: bytes) -> bytes:
    return gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content


def _http(block: bytes) -> tuple[bytes | None, bytes]:
    """An HTTP message's headers and payload; other blocks are all payload.

    Old archives often end header lines with a line feed alone.
    """
    if not block.startswith(b"HTTP/"):
        return None, block
    blank = re.search(rb"\r?\n\r?\n", block)
    return (block[: blank.start()], block[blank.end() :]) if blank else (block, b"")


def parse_arc(name: str, content: bytes) -> Iterator[tuple]:
    """The records of one ARC archive, plain or gzipped, as rows of ``ARC_SCHEMA``.

    The first record describes the archive and names its version, which decides
    the fields of every header line.  A record ends after its declared length,
    whatever its content looks like.  Record ids follow from archive name and
    position, so converting twice gives the same ids.
    """
    content, at, fields = _plain(content), 0, ARC_FIELDS[b"1"]
    while at < len(content):
        if content[at : at + 1] in b"\r\n":
            at += 1
            continue
        end = content.find(b"\n", at)
        line = content[at : end if end >= 0 else len(content)].rstrip(b"\r")
        if line.startswith(b"filedesc:"):
            # The description's own first line starts with the version.
            fields = ARC_FIELDS.get(content[end + 1 : end + 2])
            if fields is None:
                raise ValueError(f"{name}: unknown ARC version {content[end + 1 : end + 2]!r}")
        values = line.rsplit(b" ", len(fields) - 1)
        if end < 0 or len(values) < len(fields) or not values[-1].isdigit() or end + 1 + int(values[-1]) > len(content):
            raise ValueError(f"{name}: no record starts at byte {at}")
        found = dict(zip(fields, (v.decode("utf-8", "replace") for v in values)))
        block = content[end + 1 : end + 1 + int(values[-1])]
        headers, payload = _http(block)
        yield (
            f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{at}')}", found["url"], found["ip"], found["date"], found["content_type"],
            headers and headers.decode("latin-1"), "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload), block,
        )
        at = end + 1 + len(block)


def parse_warc(name: str, content: bytes) -> Iterator[tuple]:
    """The records of one WARC archive, plain or gzipped, as rows of ``WARC_SCHEMA``."""
    content, at = _plain(content), 0
    while at < len(content):
        if content[at : at + 1] in b"\r\n":
            at += 1
            continue
        end = content.find(b"\r\n\r\n", at)
        version, *lines = content[at:end].decode("utf-8", "replace").split("\r\n")
        if end < 0 or not version.startswith("WARC/"):
            raise ValueError(f"{name}: no record starts at byte {at}")
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        block = content[end + 4 : end + 4 + int(fields["content-length"])]
        headers, payload = _http(block)
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
        yield (
            fields["warc-record-id"].strip("<>"), fields["warc-type"], fields.get("warc-target-uri"), fields["warc-date"],
            fields.get("warc-refers-to", "").strip("<>") or None, headers and headers.decode("latin-1"),
            base64.b32decode(digest).hex() if digest else None, int(fields.get("payload-length", len(payload))), block,
        )
        at = end + 4 + len(block)


def _records(spark: SparkSession, path: str, parse: Callable, schema: str, batch_bytes: int = 8 << 20) -> DataFrame:
    """Parse every archive under ``path``; one archive is one task's unit of work."""
    names = [c.split()[0] for c in schema.split(", ")]
    kinds = [pa.binary() if "binary" in c else pa.int64() if "bigint" in c else pa.string() for c in schema.split(", ")]

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batched(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        for batch in batches:
            for file, content in zip(*batch.columns):
                rows, size = [], 0
                for row in parse(file.as_py().rpartition("/")[2], content.as_py()):
                    rows.append(row)
                    size += len(row[-1])
                    if size > batch_bytes:
                        yield batched(rows)
                        rows, size = [], 0
                if rows:
                    yield batched(rows)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(parsed, schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the ARC archives under ``path`` (see ``ARC_SCHEMA``)."""
    return _records(spark, path, parse_arc, ARC_SCHEMA)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC archives under ``path`` (see ``WARC_SCHEMA``).

    A revisit's digest and length are those of the payload it stands for.
    """
    return _records(spark, path, parse_warc, WARC_SCHEMA)


def convert(records: DataFrame, prefer: Column | None = None, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Turn ARC records into WARC records, one ``record`` string of bytes each.

    HTTP responses become ``response`` records, archive descriptions ``warcinfo``
    and everything else ``resource``.  Of responses with equal payloads of
    ``min_revisit_bytes`` or more, the one with the highest ``prefer`` (an
    expression over the records; by default their date) keeps its payload.  The
    others become ``revisit`` records that refer to it; equal ones are told
    apart by record id.
    """
    rank = F.struct((prefer if prefer is not None else F.col("date")).alias("prefer"), "record_id", "url", "date")
    is_http = F.col("http_headers").isNotNull()
    # Only digests that recur; combined before the shuffle, however often one does.
    kept = records.filter(is_http & (F.col("payload_bytes") >= min_revisit_bytes)).groupBy("payload_digest").agg(
        F.count("*").alias("n"), F.max(rank).alias("kept")
    ).filter("n > 1").select("payload_digest", "kept")
    joined = records.join(kept, "payload_digest", "left")
    revisit = F.coalesce(is_http & (F.col("kept.record_id") != F.col("record_id")), F.lit(False))
    kind = (
        F.when(F.col("url").startswith("filedesc:"), "warcinfo").when(revisit, "revisit").when(is_http, "response").otherwise("resource")
    )

    def iso(date: Column) -> Column:
        """A 14-digit time as WARC writes it; shorter ones start their period."""
        full = F.concat(date, F.substring(F.lit("00000101000000"), F.length(date) + 1, F.lit(14)))
        return F.regexp_replace(full, r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d).*", r"$1-$2-$3T$4:$5:$6Z")

    block = F.when(revisit, F.encode(F.concat("http_headers", F.lit("\r\n\r\n")), "ISO-8859-1")).otherwise(F.col("block"))

    def field(name: str, value: Column) -> Column:
        """A header line, or nothing where the value is null."""
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    def only(kind_: str, value: Column) -> Column:
        return F.when(F.col("type") == kind_, value)

    http = F.col("type").isin("response", "revisit")
    header = F.concat(
        F.lit("WARC/1.1\r\n"), field("WARC-Type", F.col("type")),
        field("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))), field("WARC-Date", iso(F.col("date"))),
        field("WARC-Target-URI", F.when(F.col("type") != "warcinfo", F.col("url"))),
        field("WARC-Filename", only("warcinfo", F.regexp_replace("url", "^filedesc:/*", ""))),
        field("WARC-IP-Address", F.when((F.col("type") != "warcinfo") & ~F.col("ip").isin("-", "0.0.0.0"), F.col("ip"))),
        field("WARC-Payload-Digest", F.when(F.col("type") != "warcinfo", F.col("payload_digest"))),
        field("WARC-Profile", only("revisit", F.lit(REVISIT_PROFILE))),
        field("WARC-Refers-To", only("revisit", F.concat(F.lit("<"), "kept.record_id", F.lit(">")))),
        field("WARC-Refers-To-Target-URI", only("revisit", F.col("kept.url"))),
        field("WARC-Refers-To-Date", only("revisit", iso(F.col("kept.date")))),
        field("Payload-Length", only("revisit", F.col("payload_bytes").cast("string"))),
        field("Content-Type", F.when(http, "application/http; msgtype=response").otherwise(F.col("content_type"))),
        field("Content-Length", F.octet_length("content").cast("string")), F.lit("\r\n"),
    )
    # A writer of lines adds the last of the four closing characters.
    whole = F.concat(header.cast("binary"), "content", F.lit("\r\n\r").cast("binary"))
    return joined.withColumns({"type": kind, "content": block}).select(whole.cast("string").alias("record"))


def write_warc(records: DataFrame, path: str) -> None:
    """Write converted records as gzipped WARC archives, one for each partition."""
    records.write.option("zlib.compress.level", "BEST_SPEED").text(path, compression="gzip")
