"""Web archives (WARC 1.1): written from captures, read back, and put together to one nested row per capture."""

from __future__ import annotations

import hashlib
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BREAK = "\r\n"
#: Follows every record.
RECORD_END = 2 * BREAK
#: Where the text reader cuts an archive.  A payload may hold this too, so a record's length decides.
CUT = b"\nWARC/1."
HEX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
#: Types of records that hold what a server answered.
ANSWERS = ("response", "revisit", "resource")
RECORD = (
    "record_id string, record_type string, group_id string, refers_to string, target_uri string, date string, "
    "fields map<string,string>, payload_bytes long, payload_digest string, payload binary"
)


def sha1_base32(data: Column) -> Column:
    """The SHA-1 of ``data`` in upper-case base32, the form used in archives."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(data), 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*digits), HEX_DIGITS, BASE32_DIGITS)


def _uuid(*parts: Column) -> Column:
    """A record id that depends on ``parts`` alone, so a task that runs again writes the same ids."""
    digest = F.md5(F.concat_ws("\0", *(F.coalesce(p.cast("string"), F.lit("\1")) for p in parts)))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def _one_line(value: Column) -> Column:
    """``value`` with line breaks in the form that addresses use, since they would end a header."""
    return F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))


def _record(kind: Column | str, record_id: Column, row: dict[str, Column], block: Column, content_type: str) -> Column:
    """The text of one record; headers in ``row`` whose value is null are left out."""
    headers = {"WARC-Type": F.lit(kind) if isinstance(kind, str) else kind, "WARC-Record-ID": record_id, **row, "Content-Type": F.lit(content_type), "Content-Length": F.octet_length(block)}
    lines = [F.concat(F.lit(f"{name}: "), value.cast("string")) for name, value in headers.items()]
    return F.concat(F.concat_ws(BREAK, F.lit("WARC/1.1"), *lines), F.lit(RECORD_END), block)


def write_archives(captures: DataFrame, path: str, min_revisit_bytes: int = 0, compression: str = "gzip") -> None:
    """Write ``captures`` (capture_id, url, fetched, payload, fields) as archives in the new folder ``path``.

    Each capture becomes a request, a response and a metadata record; the first and
    last name the response as concurrent.  Of captures with equal payloads of at least
    ``min_revisit_bytes``, the one with the largest capture_id keeps its
    payload, and the others are written as revisits of it.

    ``fields`` (map of strings) goes to the metadata record.  A null payload is
    empty, a null url or time is left out of the headers (a missing time becomes 1970),
    and rows that agree in everything are one capture.  Other columns are ignored.
    An empty table gives an archive without records.  With ``compression`` "gzip" every file is one
    compressed stream; "none" gives plain files, which tools that seek can use.
    """
    payload = F.coalesce(F.col("payload").cast("string"), F.lit(""))
    fetched = F.date_format(F.to_utc_timestamp(F.coalesce("fetched", F.timestamp_seconds(F.lit(0))), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    fields = F.array_join(F.transform(F.map_entries("fields"), lambda f: F.concat(_one_line(f["key"]), F.lit(": "), _one_line(F.coalesce(f["value"], F.lit(""))), F.lit(BREAK))), "")
    rows = captures.select("capture_id", _one_line(F.col("url")).alias("url"), fetched.alias("fetched"), payload.alias("payload"), F.coalesce(fields, F.lit("")).alias("fields"))
    rows = rows.withColumn("digest", sha1_base32(F.col("payload")))
    rows = rows.withColumn("record", _uuid(*map(F.col, ("capture_id", "url", "fetched", "fields", "digest"))))

    # Which payload is stored is settled on ids and digests alone; payloads move once, to meet the answer.
    known = rows.where(F.octet_length("payload") >= min_revisit_bytes).select("digest", "capture_id", "record", "url", "fetched")
    stored = known.groupBy("digest").agg(F.max(F.struct("capture_id", "record", "url", "fetched")).alias("stored"))
    again = known.select("digest", "record").join(stored, "digest").where("record <> stored.record").select("record", "stored")
    rows = rows.dropDuplicates(["record"]).join(again.dropDuplicates(["record"]), "record", "left")

    host = F.regexp_extract("url", "^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)
    target = F.regexp_extract("url", "^[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*([^#]*)", 1)
    request = F.concat(F.lit("GET "), F.when(F.coalesce(target, F.lit("")).startswith("/"), target).otherwise(F.concat(F.lit("/"), F.coalesce(target, F.lit("")))), F.lit(" HTTP/1.1\r\nHost: "), F.coalesce(host, F.lit("")), F.lit(RECORD_END))
    answer = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("payload").cast("string"), F.lit(RECORD_END))
    place = {"WARC-Target-URI": F.col("url"), "WARC-Date": F.col("fetched")}
    part = {**place, "WARC-Concurrent-To": F.col("record")}
    first = F.col("stored")
    revisit = {
        "WARC-Refers-To": first["record"], "WARC-Refers-To-Target-URI": first["url"], "WARC-Refers-To-Date": first["fetched"],
        "WARC-Profile": F.when(first.isNotNull(), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
    }
    records = F.array(
        _record("request", _uuid(F.col("record"), F.lit("request")), part, request, "application/http; msgtype=request"),
        _record(
            F.when(first.isNull(), "response").otherwise("revisit"), F.col("record"), {**place, **revisit, "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest")},
            F.concat(answer, F.when(first.isNull(), F.col("payload")).otherwise("")), "application/http; msgtype=response",
        ),
        _record("metadata", _uuid(F.col("record"), F.lit("metadata")), part, F.col("fields"), "application/warc-fields"),
    )
    rows.select(F.explode(records)).write.option("lineSep", RECORD_END).option("compression", compression).text(path)


def _headers(lines: bytes) -> dict[str, str]:
    """Header lines by lower-case name; a repeated header keeps its first value."""
    found: dict[str, str] = {}
    for line in lines.decode(errors="replace").split("\r\n"):
        name, colon, value = line.partition(":")
        if colon:
            found.setdefault(name.strip().lower(), value.strip())
    return found


def _unchunked(body: bytes) -> bytes:
    """The content of a body that was sent in chunks."""
    parts, at = [], 0
    while True:
        line = body.find(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16) if line > at else 0
        if not size:
            return b"".join(parts)
        parts.append(body[line + 2 : line + 2 + size])
        at = line + 4 + size


def _parsed(headers: dict[str, str], block: bytes) -> tuple:
    """One record as a row of RECORD."""
    kind, content = headers.get("warc-type"), headers.get("content-type", "")
    fields, payload = None, block
    if content.startswith("application/warc-fields"):
        fields = [*_headers(block).items()]
    elif content.startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        http = _headers(head)
        if http.get("transfer-encoding", "").lower() == "chunked":
            payload = _unchunked(payload)
    size, digest = len(payload), b32encode(hashlib.sha1(payload).digest()).decode()
    if kind == "revisit":  # the headers tell about the payload that is stored elsewhere
        length = http.get("content-length") if content.startswith("application/http") else None
        size, digest = int(length) if length else None, headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    own = headers.get("warc-record-id")
    return own, kind, headers.get("warc-concurrent-to", own), headers.get("warc-refers-to"), headers.get("warc-target-uri"), headers.get("warc-date"), fields, size, digest, payload


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in ``path``, with the columns of RECORD.

    ``group_id`` is the record named as concurrent, or the record's own id.
    ``fields`` holds what a record of named fields says, by lower-case names.  ``payload_bytes`` and
    ``payload_digest`` are computed from the payload; those of a revisit are what its headers
    say about the payload stored elsewhere.

    Archives may be compressed, also record by record, and are read as a stream:
    a task holds a batch of records, never a file.  One that ends within a
    record raises an error.  So does a plain, uncompressed archive if a payload has a line that starts
    like a record and Spark splits the file there; compressed files are never split.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string()] * 6 + [pa.map_(pa.string(), pa.string()), pa.int64(), pa.string(), pa.binary()]
        names = [column.split()[0] for column in RECORD.split(", ")]
        held, source, missing = [], None, 0
        for batch in batches:
            found, size = [], 0
            for piece, place in zip(batch.column("piece"), batch.column("place").to_pylist()):
                piece = piece.as_py()
                if missing and place != source:
                    raise ValueError(f"{source} ends within a record")
                source = place
                held.append(piece)
                missing -= len(piece) + len(CUT)
                if missing > 0:
                    continue
                data = CUT.join(held)
                head = data.find(b"\r\n\r\n")
                if head > 0:
                    headers = _headers(data[:head])
                    end = head + 4 + int(headers.get("content-length", 0))
                    missing = max(0, end - len(data))
                else:  # an empty archive, or headers that go on
                    headers, missing = {}, int(bool(data.strip()))
                if headers and not missing:
                    found.append(_parsed(headers, data[head + 4 : end]))
                    size += end
                if not missing:
                    held = []
                if size > 16_000_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names=names)
                    found, size = [], 0
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names=names)
        if missing > 0:
            raise ValueError(f"{source} ends within a record")

    lines = spark.read.option("lineSep", CUT.decode()).text(path)
    place = F.concat_ws("@", "_metadata.file_path", "_metadata.file_block_start")
    return lines.select(F.col("value").cast("binary").alias("piece"), place.alias("place")).mapInArrow(run, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: group_id, answer, requests and metadata, from rows of ``read_records``.

    Records of one capture name one of them as concurrent, most often the
    response, or the request in archives where the response comes second.  So they all have the same
    ``group_id``.  ``answer`` holds the response, revisit or resource (of several the one with the smallest
    record_id; null if the archive has none), the others are lists, empty if there are none.  Records of other types
    are left out.  Each part keeps all columns of ``records``; drop ``payload``
    first where it isn't needed, so that it isn't moved.  A record read twice counts once.
    """
    own = F.struct(*[F.col(f"`{c}`") for c in records.columns if c != "group_id"])
    of = lambda *kinds: F.when(F.col("record_type").isin(*kinds), own)
    return records.where(F.col("record_type").isin(*ANSWERS, "request", "metadata")).groupBy("group_id").agg(
        F.min_by(of(*ANSWERS), F.when(F.col("record_type").isin(*ANSWERS), F.col("record_id"))).alias("answer"),
        F.collect_list(of("request")).alias("requests"),
        F.collect_list(of("metadata")).alias("metadata"),
    )
