"""WARC archives of crawled pages.

The writer stores every payload once: of pages with equal payloads, the one with the smallest id
becomes a ``response`` record, the others short ``revisit`` records that refer to it. Each record
is a gzip member of its own.

The reader salvages damaged archives. A record whose checksum, length or payload digest fails is
not the end of the file: the reader searches on for the next gzip member or plain version line
that holds a valid record, and reports the bytes in between as a gap. A gzip member may hold many
records; within its contents the reader goes on in the same way. Of a member that is cut off or
damaged, the records before the damage are kept. No more than one record is held in memory.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, functions as F

from recoflow.llm.text import utf8
from recoflow.sources.scratch import materialise

GZIP_WITH_HEADER = 31
GZIP_START, PLAIN_START = b"\x1f\x8b\x08", b"WARC/1."
RECORD_START = re.compile(re.escape(GZIP_START) + b"|" + re.escape(PLAIN_START))
BUFFER_BYTES = 1 << 20
UNPACKED_BYTES = 512            # compressed bytes at a time; damage is located to within as many
HEADER_BYTES = 1 << 20          # a longer header is taken for damage
BATCH_ROWS, BATCH_BYTES = 5_000, 64 << 20


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def one_line(value: str) -> str:
    """Header values may not hold line breaks."""
    return re.sub(r"[\r\n]+", " ", value)


def record_bytes(page_id: str | None, url: str | None, payload: bytes, first_page: str | None, date: str) -> bytes:
    """One WARC record. ``first_page`` is the page whose record already holds this payload, if any."""
    fields = {
        "WARC-Type": "response" if first_page is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id or ''}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{base32_sha1(payload)}",
        "X-Payload-Length": str(len(payload)),
    }
    if url:
        fields["WARC-Target-URI"] = one_line(url)
    if first_page is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{first_page}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
        payload = b""
    fields["Content-Length"] = str(len(payload))
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode("utf-8", "surrogatepass") + b"\r\n" + payload + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z",
                   min_revisit_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to WARC archives under ``folder``: one row per archive.

    Payloads below ``min_revisit_bytes`` are stored every time. NULL html is an empty payload;
    rows that repeat the smallest page_id of a payload are all responses, and rows without an id
    revisit a page that has one. Other columns are ignored. Every attempt of a task writes a file
    of its own, and only files of finished tasks are returned.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    digests = rows.select("page_id", F.octet_length("html").alias("size"), F.sha1("html").alias("digest"))
    shared = (digests.where(F.col("size") >= min_revisit_bytes).groupBy("digest")
              .agg(F.min("page_id").alias("first_page"), F.count(F.lit(1)).alias("copies"))
              .where("copies > 1").drop("copies"))
    marked = (rows.withColumn("digest", F.sha1("html")).join(shared, "digest", "left")
              .withColumn("first_page", F.when(~F.col("page_id").eqNullSafe(F.col("first_page")), F.col("first_page")))
              .select(F.col("page_id").cast("string"), "url", "html", F.col("first_page").cast("string")))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        path, records = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(path, compression=None, buffer_size=BUFFER_BYTES) as out:
            for batch in batches:
                for page in batch.itertuples(index=False):
                    member = zlib.compressobj(1, zlib.DEFLATED, GZIP_WITH_HEADER)
                    out.write(member.compress(record_bytes(page.page_id, page.url, utf8(page.html), page.first_page, date)))
                    out.write(member.flush())
                    records += 1
        yield pd.DataFrame({"archive": [path.rsplit("/", 1)[1]], "records": [records]})

    # Written out, so that no later step runs the writing tasks again.
    return materialise(marked.mapInPandas(write, "archive string, records long"), "warc-index")


class Record(NamedTuple):
    """A record, or a gap if ``problem`` says why the bytes could not be read.

    All records and gaps within one gzip member have the offset and length of that member, up to the
    last whole record if it is cut off or damaged.
    """
    offset: int
    length: int
    problem: str | None
    fields: dict[str, str]
    payload: bytes


class DamagedRecord(ValueError):
    pass


class IncompleteRecord(DamagedRecord):
    """The data ends before the record does; ``missing`` more bytes are needed at least."""

    def __init__(self, missing: int):
        super().__init__("cut-off record")
        self.missing = missing


def parse_record(data: bytes, at: int = 0) -> tuple[dict[str, str], bytes, int]:
    """Fields (names in lower case), payload and total length of the record that starts at ``at``."""
    if PLAIN_START.startswith(data[at:at + len(PLAIN_START)]) and len(data) - at < len(PLAIN_START):
        raise IncompleteRecord(1)
    blank = data.find(b"\r\n\r\n", at, at + HEADER_BYTES) if data.startswith(PLAIN_START, at) else -1
    if blank < 0:
        if data.startswith(PLAIN_START, at) and len(data) - at < HEADER_BYTES:
            raise IncompleteRecord(1)
        raise DamagedRecord("no record header")
    lines = data[at:blank].decode("utf-8", "surrogatepass").split("\r\n")[1:]
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    if not fields.get("content-length", "").isdecimal():
        raise DamagedRecord("no content length")
    start = blank + 4
    end = start + int(fields["content-length"])
    if end + 4 > len(data):
        raise IncompleteRecord(end + 4 - len(data))
    if data[end:end + 4] != b"\r\n\r\n":
        raise DamagedRecord("wrong content length")
    payload = data[start:end]
    if has_digest(fields) and fields["warc-payload-digest"][5:] != base32_sha1(payload):
        raise DamagedRecord("wrong payload digest")
    return fields, payload, end + 4 - at


def has_digest(fields: dict[str, str]) -> bool:
    """Whether the record's own payload can be checked."""
    return fields.get("warc-type") == "response" and fields.get("warc-payload-digest", "").startswith("sha1:")


def unpack_member(source: io.BufferedReader, offset: int) -> Iterator[tuple[bytes, int]]:
    """Contents of the gzip member at ``offset`` in pieces, each with the compressed bytes used so far."""
    source.seek(offset)
    unpack, taken = zlib.decompressobj(GZIP_WITH_HEADER), 0
    while not unpack.eof:
        data = unpack.unconsumed_tail
        if not data:
            data = source.read(UNPACKED_BYTES)
            taken += len(data)
        if not data:
            raise DamagedRecord("cut-off member")
        try:
            piece = unpack.decompress(data, BUFFER_BYTES)
        except zlib.error:
            raise DamagedRecord("damaged member") from None
        yield piece, taken - len(unpack.unconsumed_tail) - len(unpack.unused_data)


def measure_member(source: io.BufferedReader, offset: int) -> tuple[int, str | None]:
    """Compressed length of a gzip member, and what is wrong with it, if anything."""
    length = 0
    try:
        for _, length in unpack_member(source, offset):
            pass
    except DamagedRecord as error:
        return length, str(error)
    return length, None


def member_records(source: io.BufferedReader, offset: int) -> Iterator[tuple[str | None, dict[str, str], bytes, int]]:
    """Problem, fields, payload and compressed bytes read so far, for every record and gap in a gzip member.

    If a checksum fails, the last record only counts if its own digest is right.
    """
    data, at, used, pieces = b"", 0, 0, unpack_member(source, offset)
    problem = held = damage = None

    def more(wanted: int) -> bytes:
        nonlocal damage, used
        parts = []
        try:
            while wanted > 0 and (piece := next(pieces, None)):
                parts.append(piece[0])
                used = piece[1]
                wanted -= len(piece[0])
        except DamagedRecord as error:
            damage = str(error)
        return b"".join(parts)

    while True:
        try:
            fields, payload, length = parse_record(data, at)
        except (DamagedRecord, UnicodeDecodeError) as error:
            if isinstance(error, IncompleteRecord) and (added := more(error.missing)):
                data, at = data[at:] + added, 0
                continue
            if at == len(data):
                break
            problem = problem or str(error)
            following = data.find(PLAIN_START, at + 1)
            # A version line may straddle two pieces.
            at = max(at + 1, len(data) - len(PLAIN_START) + 1) if following < 0 else following
            continue
        if held:
            yield held
        if problem:
            yield problem, {}, b"", used
            problem = None
        held = (None, fields, payload, used)
        at += length
    if held and (damage != "damaged member" or has_digest(held[1])):
        yield held
    if problem and not damage:
        yield problem, {}, b"", used


def read_plain(source: io.BufferedReader, offset: int) -> tuple[dict[str, str], bytes, int]:
    """The uncompressed record at ``offset``, like :func:`parse_record`; reads little more than the record."""
    source.seek(offset)
    data, wanted = b"", 4096
    while True:
        added = source.read(wanted)
        data += added
        try:
            return parse_record(data)
        except IncompleteRecord as error:
            if not added:
                raise
            wanted = max(error.missing, 4096)


def next_start(source: io.BufferedReader, offset: int) -> int | None:
    """Where the next gzip member or version line may start, from ``offset`` on."""
    while True:
        source.seek(offset)
        data = source.read(BUFFER_BYTES)
        if found := RECORD_START.search(data):
            return offset + found.start()
        if len(data) < BUFFER_BYTES:
            return None
        offset += len(data) - len(PLAIN_START) + 1  # a start may straddle two reads


def salvage(source: io.BufferedReader, size: int) -> Iterator[Record]:
    """All readable records of an archive in order, with a gap wherever bytes had to be skipped."""
    offset, gap, problem = 0, None, ""
    while offset < size:
        source.seek(offset)
        first = source.read(len(PLAIN_START))
        try:
            if first.startswith(GZIP_START):
                length, damage = measure_member(source, offset)
                good = (found[3] for found in member_records(source, offset) if not found[0])
                readable = max(good, default=0) if damage else next(good, 0)
                if not readable:
                    raise DamagedRecord(damage or "no record header")
                length = readable if damage else length
            elif first == PLAIN_START:
                fields, payload, length = read_plain(source, offset)
                damage, records = None, [(None, fields, payload)]
            else:
                raise DamagedRecord("no record start")
        except (DamagedRecord, UnicodeDecodeError) as error:
            if gap is None:
                gap, problem = offset, str(error)
            following = next_start(source, offset + 1)
            offset = size if following is None else following
            continue
        if gap is not None:
            yield Record(gap, offset - gap, problem, {}, b"")
            gap = None
        if first.startswith(GZIP_START):
            records = (found[:3] for found in member_records(source, offset))
        for found in records:
            yield Record(offset, length, *found)
        offset += length
        if damage:
            gap, problem = offset, damage
            following = next_start(source, offset)
            offset = size if following is None else following
    if gap is not None:
        yield Record(gap, size - gap, problem, {}, b"")


def read_archives(archives: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Records and gaps of the archives named in ``archive``, one archive at a time per task.

    ``problem`` is NULL for a record; for a gap it says what was wrong, and ``offset`` and
    ``length`` give the quarantined bytes. Without ``payloads`` that column stays NULL.
    """
    schema = ("archive string, offset long, length long, problem string, fields map<string,string>, "
              "payload binary")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        rows, held = [], 0
        for name in (name for batch in batches for name in batch["archive"]):
            with store.open_input_file(f"{root}/{name}") as file:
                for record in salvage(io.BufferedReader(file, BUFFER_BYTES), file.size()):
                    rows.append((name, *record[:4], record.payload if payloads else None))
                    held += len(record.payload) if payloads else 0
                    if len(rows) >= BATCH_ROWS or held >= BATCH_BYTES:
                        yield pd.DataFrame(rows, columns=["archive", *Record._fields])
                        rows, held = [], 0
        if rows:
            yield pd.DataFrame(rows, columns=["archive", *Record._fields])

    spread = archives.select("archive").repartition(max(1, archives.count()), "archive")
    return spread.mapInPandas(read, schema)
