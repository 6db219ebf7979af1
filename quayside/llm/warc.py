"""Web archives: write pages as WARC records, and read archives back as a table of payload chunks.

No step holds more of a record than one line of an archive. Writing sends a payload above
``CHUNK_BYTES`` in HTTP's chunked coding, each chunk on a line of its own, so that one long payload
is many rows. Reading takes lines as they come and cuts payloads into rows of record identifier and
chunk number. Each row carries the digest of the payload up to its end; the last one's is that of the
whole payload. Archives are written and read by Spark's own text source, on any storage it knows.
"""

from __future__ import annotations

import hashlib
from base64 import b32encode
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.exact_dedup import exact_groups

#: Bytes of payload in one written chunk, and in one row when read.
CHUNK_BYTES = 32_768
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK_SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, chunk long, data binary, "
    "payload_bytes long, digest string, last boolean, intact boolean")
#: Rows that a reading task hands over at once.
ROWS = 1_000


# ---------------------------------------------------------------- writing


def base32(digest: Column) -> Column:
    """A hexadecimal digest of 160 bits in base 32, upper case."""
    parts = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_uri(record_id: Column) -> Column:
    return F.concat(F.lit("<urn:record:"), F.url_encode(F.coalesce(record_id.cast("string"), F.lit(""))), F.lit(">"))


def field(name: str, value: Column) -> Column:
    """A header line, or nothing where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))


def archive_lines(pages: DataFrame, chunk_bytes: int) -> DataFrame:
    """The lines of an archive, without their line feeds; those of a page follow each other.

    ``pages`` has ``id``, ``url``, ``payload`` (binary), ``digest`` and ``refers_to``, which is not null
    for revisits. Their payload is left out, but its length stays in the HTTP header.
    """
    size, revisit = F.length("payload"), F.col("refers_to").isNotNull()
    chunked, rest = ~revisit & (size > chunk_bytes), size % chunk_bytes
    edges = len(f"{chunk_bytes:X}") + 4  # a chunk's length and two line ends
    coded = (F.floor(size / chunk_bytes) * (edges + chunk_bytes)
             + F.when(rest > 0, F.length(F.hex(rest)) + 4 + rest).otherwise(0) + 5)
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
        field("Transfer-Encoding", F.when(chunked, "chunked")), field("Content-Length", F.when(~chunked, size)), F.lit("\r\n"))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", record_uri(F.col("id"))),
        field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        field("WARC-Profile", F.when(revisit, REVISIT)),
        field("WARC-Refers-To", F.when(revisit, record_uri(F.col("refers_to")))),
        field("Content-Type", F.lit("application/http; msgtype=response")),
        field("Content-Length", F.octet_length(http) + F.when(revisit, 0).when(chunked, coded).otherwise(size)),
        F.lit("\r\n"))

    def chunk(i: Column) -> Column:
        data = F.substring("payload", (i * chunk_bytes + 1).cast("int"), F.lit(chunk_bytes))
        return F.concat(F.hex(F.length(data)), F.lit("\r\n"), data.cast("string"), F.lit("\r"))

    last_line_end = F.regexp_replace(http, r"\n\z", "")
    return pages.select(F.explode(
        F.when(chunked, F.concat(
            F.array(F.concat(head, last_line_end)),
            F.transform(F.sequence(F.lit(0), F.ceil(size / chunk_bytes).cast("int") - 1), chunk),
            F.array(F.lit("0\r\n\r\n\r\n\r"))))
        .otherwise(F.array(F.concat(head, http, F.when(revisit, "").otherwise(F.col("payload").cast("string")), F.lit("\r\n\r"))))
    ).alias("line"))


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   revisit_bytes: int = 0, chunk_bytes: int = CHUNK_BYTES) -> None:
    """Write a record for each row of ``pages`` to gzip archives in the new folder ``folder``.

    Text payloads are written in UTF-8, binary ones as they are; null counts as empty. Of equal
    payloads of at least ``revisit_bytes``, the row with the smallest id is a response and the others
    are revisits that refer to it; shorter payloads are all responses. Rows that repeat an id together
    with its payload are alike: all responses or all revisits. Other columns are ignored.
    """
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
        F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload")).withColumn("sha1", F.sha1("payload"))
    groups = exact_groups(rows.where(F.length("payload") >= revisit_bytes).select("id", "sha1"), "id", "sha1")
    again = groups.where(~F.col("id").eqNullSafe(F.col("keep_id"))).select(
        F.col("id").alias("_id"), F.col("digest").alias("_digest"), F.col("keep_id").alias("refers_to")).distinct()
    same = rows["id"].eqNullSafe(again["_id"]) & (F.unhex(F.sha2(rows["sha1"], 256)) == again["_digest"])
    marked = rows.join(again, same, "left").withColumn("digest", base32(F.col("sha1")))
    archive_lines(marked, chunk_bytes).write.option("lineSep", "\n").option("compression", "gzip").text(folder)


# ---------------------------------------------------------------- reading


def number(text: str | bytes | None, base: int = 10) -> int:
    """The number that a header states; 0 where it states none."""
    try:
        return max(0, int(text or b"0", base))
    except ValueError:
        return 0


class Source:
    """The bytes of an archive, from its lines; no part that it gives spans two of them."""

    def __init__(self, lines: Iterator[bytes]) -> None:
        self.lines, self.held = lines, b""

    def part(self, most: int) -> bytes:
        """The next bytes, at most ``most``; none at the end."""
        held = self.held or next(self.lines, b"")
        self.held = held[most:]
        return held[:most]

    def header(self, left: int) -> tuple[dict[str, str], int]:
        """The fields of a header that ends with an empty line, and what is left of ``left`` bytes after it."""
        fields: dict[str, str] = {}
        while left and (line := self.part(left)):
            left -= len(line)
            if not line.strip():
                break
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        return fields, left

    def body(self, left: int, chunked: bool) -> Iterator[bytes]:
        """The payload in ``left`` bytes, free of chunked coding; lines that should state a chunk's length but don't are left out."""
        while left:
            size = left
            if chunked:
                line = self.part(left)
                left -= len(line)
                size = min(left, number(line.split(b";")[0].strip(), 16))
            while size and (part := self.part(size)):
                size, left = size - len(part), left - len(part)
                yield part
            if size:
                return  # the archive ends early
            if chunked and left:
                left -= len(self.part(left))  # the line end behind a chunk


def payload_chunks(parts: Iterator[bytes], most: int) -> Iterator[tuple[bytes, int, str, bool]]:
    """Chunks of ``most`` bytes, each with the length and digest of the payload up to its end, and whether it is the last."""
    held, size, digest = bytearray(), 0, hashlib.sha1()
    for part in parts:
        for at in range(0, len(part), most):
            held += part[at:at + most]
            if len(held) > most:
                chunk, held = bytes(held[:most]), held[most:]
                size += len(chunk)
                digest.update(chunk)
                yield chunk, size, b32encode(digest.digest()).decode(), False
    digest.update(held)
    yield bytes(held), size + len(held), b32encode(digest.digest()).decode(), True


def record_chunks(lines: Iterator[bytes], most: int) -> Iterator[tuple]:
    """Rows of ``CHUNK_SCHEMA`` for the records of one archive."""
    source = Source(lines)
    while line := source.part(1 << 62):
        if not line.startswith(b"WARC/"):
            continue  # the empty lines behind a record, or what a damaged one left
        fields, _ = source.header(1 << 62)
        left = number(fields.get("content-length"))
        http: dict[str, str] = {}
        if fields.get("content-type", "").startswith("application/http"):
            http, left = source.header(left)
        known = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
        about = [fields.get(f"warc-{name}") for name in ("record-id", "type", "target-uri", "refers-to")]
        chunks = payload_chunks(source.body(left, http.get("transfer-encoding", "").lower() == "chunked"), most)
        for i, (data, size, digest, last) in enumerate(chunks):
            if about[1] == "revisit":
                size, digest = number(http.get("content-length")), known
            yield *about, i, data, size, digest, last, (digest == known if last and known else None)


def read_chunks(spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES, data: bool = True) -> DataFrame:
    """The archives in ``folder`` as a table of payload chunks.

    Columns: ``record_id``, ``record_type``, ``target_uri`` and ``refers_to`` from the header; ``chunk``, counted
    from 0; ``data``, at most ``chunk_bytes`` of payload (null without ``data``); ``payload_bytes`` and ``digest``
    of the payload up to the chunk's end; ``last``; and there ``intact``, whether the digest is the one that
    the record states (null if it states none). Revisits have one chunk without data, with the length
    and digest of the payload that they refer to. HTTP headers and chunked coding aren't part of payloads.

    Archives compressed with gzip are read by one task each. Others must fit in one split of
    ``spark.sql.files.maxPartitionBytes``; a longer one ends the job with an error.
    """
    lines = spark.read.option("lineSep", "\n").text(folder).select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("begin"),
        F.col("value").cast("binary").alias("line"))
    names = [f.split()[0] for f in CHUNK_SCHEMA.split(", ")]
    kinds = [{"long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}.get(f.split()[1], pa.string()) for f in CHUNK_SCHEMA.split(", ")]

    def all_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
        for batch in batches:
            if any(batch.column("begin").unique().to_pylist()):
                raise ValueError("an archive without compression is longer than spark.sql.files.maxPartitionBytes")
            for file, line in zip(batch.column("file").to_pylist(), batch.column("line"), strict=True):
                yield file, line.as_py() + b"\n"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for _, own in groupby(all_lines(batches), itemgetter(0)):
            for row in record_chunks(map(itemgetter(1), own), chunk_bytes):
                rows.append(row if data else (*row[:5], None, *row[6:]))
                if len(rows) == ROWS:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)
                    rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return lines.mapInArrow(run, CHUNK_SCHEMA)


def stated_id(uri: Column) -> Column:
    """The identifier that ``write_archives`` put in a record's URI; null where it was null."""
    return F.nullif(F.try_url_decode(F.regexp_extract(uri, "^<urn:record:(.*)>$", 1)), F.lit(""))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives in ``folder``: ``id``, ``refers_to``, ``record_type``, ``payload_bytes``, ``digest``, ``intact``."""
    return read_chunks(spark, folder, data=False).where("last").select(
        stated_id(F.col("record_id")).alias("id"), stated_id(F.col("refers_to")).alias("refers_to"),
        "record_type", "payload_bytes", "digest", "intact")
