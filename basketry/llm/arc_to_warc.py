"""Convert legacy ARC archives to WARC, and read WARC archives.

An ARC file opens with a version block; each record is one header line, whose
fields depend on the version, and as many bytes as the line declares. The
converter gives every capture a WARC record with an identifier, an ISO date, a
type and a payload digest made from what the ARC record holds. Of captures with
equal payloads the earliest is kept as a response and the others become revisits
that refer to it.

Archives are units of about 100 MB by custom, and each is one task's work.
Records are written with Spark's text writer: a WARC record ends with two line
ends, which serve as its line separator.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.storage import sized, stored

# Header fields after the URL, by the version number of the archive.
FIELDS = {1: 4, 2: 9}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
RECORDS_PER_FILE = 2000
ARC_SCHEMA = ("record_id string, url string, ip string, date string, content_type string, "
              "http_header binary, payload binary, digest string, truncated boolean")
WARC_SCHEMA = ("record_id string, record_type string, url string, date string, digest string, "
               "refers_to string, http_header string, payload binary")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _unzipped(content: bytes) -> bytes:
    return gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP header, with the empty line that ends it, and payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    ends = [(at, at + len(end)) for end in (b"\r\n\r\n", b"\n\n") if (at := block.find(end)) >= 0]
    cut = min(ends)[1] if ends else len(block)
    return block[:cut], block[cut:]


def arc_captures(name: str, content: bytes) -> Iterator[tuple]:
    """The captures of one archive, plain or gzipped, as rows of ARC_SCHEMA.

    URLs may hold spaces, so a header line is read from its end. A line that is
    no header is skipped, and a record cut off by the end of the file keeps
    what there is and is marked truncated.
    """
    content, at, fields = _unzipped(content), 0, FIELDS[1]
    while at < len(content):
        end = content.find(b"\n", at)
        end = len(content) if end < 0 else end
        parts = content[at:end].decode("utf-8", "replace").strip("\r").rsplit(" ", fields)
        begin, at = at, end + 1
        if begin == 0 and parts[0].startswith("filedesc:"):
            length = int(parts[-1])
            version = content[at:at + length].split(b" ", 1)[0].strip()
            fields = FIELDS[int(version)] if version in (b"1", b"2") else fields
            at += length
            continue
        if len(parts) <= fields or not (parts[-1].isdigit() and parts[2].isdigit()):
            continue
        length = int(parts[-1])
        header, payload = _split_http(content[at:at + length])
        truncated, at = at + length > len(content), at + length
        url, ip, date, kind = parts[:4]
        identity = uuid.uuid5(uuid.NAMESPACE_URL, f"{name}#{begin} {url} {date}")
        yield (f"<urn:uuid:{identity}>", url, ip, date.ljust(14, "0")[:14], kind, header, payload,
               payload_digest(payload), truncated)


def arc_records(archives: DataFrame) -> DataFrame:
    """All captures of `archives` (path and content, as the binaryFile source gives them).

    Null and empty contents hold none.
    """
    columns = [c.split()[0] for c in ARC_SCHEMA.split(", ")]

    def captures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                yield pd.DataFrame(list(arc_captures(name or "", bytes(content or b""))), columns=columns)

    return archives.select("path", "content").mapInPandas(captures, ARC_SCHEMA)


def write_warc(captures: DataFrame, path: str, revisit_from_bytes: int = 0,
               records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write captures as gzipped WARC files.

    Captures with equal payloads of at least `revisit_from_bytes` bytes become
    one response, the earliest by date and then by identifier, and revisits.
    """
    long_enough = F.octet_length("payload") >= revisit_from_bytes
    first = stored(captures.where(long_enough).groupBy("digest")
                   .agg(F.min(F.struct("date", "record_id")).alias("first"), F.count(F.lit(1)).alias("n"))
                   .where("n > 1").select("digest", F.col("first.record_id").alias("refers_to")), "first-captures")
    rows = captures.join(sized(first), "digest", "left")
    revisit = long_enough & F.coalesce(F.col("refers_to") != F.col("record_id"), F.lit(False))
    day = F.regexp_replace("date", r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", r"$1-$2-$3T$4:$5:$6Z")
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    block = F.when(revisit, F.col("http_header")).otherwise(F.concat("http_header", "payload"))
    is_http = F.octet_length("http_header") > 0
    record = F.concat(
        F.lit("WARC/1.0\r\n"), line("WARC-Type", F.when(revisit, "revisit").when(is_http, "response").otherwise("resource")),
        line("WARC-Record-ID", F.col("record_id")), line("WARC-Date", day), line("WARC-Target-URI", F.col("url")),
        line("WARC-IP-Address", F.col("ip")), line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, F.concat(line("WARC-Refers-To", F.col("refers_to")),
                                 line("WARC-Profile", F.lit(REVISIT_PROFILE)))).otherwise(""),
        F.when(F.col("truncated"), line("WARC-Truncated", F.lit("unspecified"))).otherwise(""),
        line("Content-Type", F.when(is_http, "application/http; msgtype=response").otherwise(F.col("content_type"))),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block.cast("string"))
    (rows.select(record).write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_file).text(path))


def warc_entries(content: bytes) -> Iterator[tuple]:
    """The records of one WARC file, plain or gzipped, as rows of WARC_SCHEMA."""
    content, at = _unzipped(content), 0
    while (begin := content.find(b"WARC/", at)) >= 0:
        end = content.find(b"\r\n\r\n", begin)
        if end < 0:
            return
        lines = content[begin:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        at = end + 4 + int(fields.get("content-length", 0))
        header, payload = _split_http(content[end + 4:at])
        kind = fields.get("warc-type")
        yield (fields.get("warc-record-id"), kind, fields.get("warc-target-uri"), fields.get("warc-date"),
               fields.get("warc-payload-digest", "").removeprefix("sha1:"), fields.get("warc-refers-to"),
               header.decode("utf-8", "replace"), None if kind == "revisit" else payload)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC files under `path`; revisits have a null payload."""
    columns = [c.split()[0] for c in WARC_SCHEMA.split(", ")]

    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                yield pd.DataFrame(list(warc_entries(bytes(content))), columns=columns)

    files = spark.read.format("binaryFile").load(path)
    return files.select("content").mapInPandas(entries, WARC_SCHEMA)


def resolved_captures(records: DataFrame) -> DataFrame:
    """Each record with the size of its full payload and the header of the capture
    it refers to; a revisit takes the size from that capture."""
    records = stored(records.withColumn("payload_bytes", F.octet_length("payload").cast("long")).drop("payload"),
                     "warc-records")
    originals = records.where("record_type != 'revisit'").select(
        F.col("record_id").alias("refers_to"), F.col("http_header").alias("original_header"),
        F.col("payload_bytes").alias("original_bytes"))
    return (records.join(originals, "refers_to", "left")
            .withColumn("payload_bytes", F.coalesce("payload_bytes", "original_bytes")).drop("original_bytes"))
