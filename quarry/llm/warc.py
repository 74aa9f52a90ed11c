"""WARC archives: write pages as records, and read archives back even where they are damaged.

Archives go through Spark's text source, which stores and returns bytes unchanged when values
are cast from and to binary. So they can lie wherever Spark can write, and a lost task is
simply run again. An archive file is read by one task, as a stream: a task holds one record
and a few megabytes more.

The reader checks each record: the gzip member, the length, the end mark and the block
digest. After a failed check it looks for the next gzip member or version line that starts a
sound record and goes on there. What lies between is reported as a gap with its byte range.
"""

from __future__ import annotations

import hashlib
import itertools
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.joins import written

#: Payloads shorter than this are stored again rather than referred to.
REVISIT_BYTES = 100
#: A longer record counts as damaged, so that a wrong length can't fill a task's memory.
LONGEST = 1 << 28
LONGEST_HEADER = 1 << 20
READ_BYTES, OUT_BYTES = 1 << 16, 1 << 22
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("file string, start bigint, length bigint, problem string, headers map<string,string>, "
           "http string, payload binary")


# ---------------------------------------------------------------- writing

def first_holders(pages: DataFrame, least_bytes: int = REVISIT_BYTES) -> DataFrame:
    """(id, digest, refers_to) of the pages whose payload a page with a smaller id holds too.

    Only ids and digests are joined. Digests with over a thousandth of all rows, at most a
    thousand, go to every executor, so a common payload does not gather in one task.
    """
    keyed = written(pages.where(F.octet_length("payload") >= least_bytes).select("id", "digest"))
    repeated = written(keyed.groupBy("digest").agg(F.min("id").alias("refers_to"), F.count(F.lit(1)).alias("copies"))
                       .where("copies > 1"))
    common = F.broadcast(repeated.where(F.col("copies") > keyed.count() / 1000))
    rest = keyed.join(common, "digest", "left_anti").join(repeated, "digest")
    return (keyed.join(common, "digest").unionByName(rest).where("id != refers_to")
            .select("id", "digest", "refers_to").distinct())


def named_fields(fields: dict[str, object]) -> bytes:
    """Header lines; fields without a value are left out."""
    return b"".join(f"{name}: {value}\r\n".encode() for name, value in fields.items() if value is not None)


def record(key: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One record without its end mark: a response, or a revisit that leaves out the payload."""
    http = b"HTTP/1.1 200 OK\r\n" + named_fields({"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http + b"\r\n" + (payload if refers_to is None else b"")
    encoded = url and re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
    return b"WARC/1.1\r\n" + named_fields({
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{key or ''}>",
        "WARC-Date": date, "WARC-Target-URI": encoded, "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "WARC-Profile": refers_to and REVISIT_PROFILE, "WARC-Refers-To": refers_to and f"<urn:page:{refers_to}>",
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}) + b"\r\n" + block


def member(data: bytes) -> bytes:
    """``data`` as one gzip member."""
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   date: Column | None = None, compress: bool = True) -> None:
    """Write one record per row as WARC files in the new folder ``path``.

    Of rows with equal payloads of ``REVISIT_BYTES`` or more, the one with the smallest id holds
    the payload and the others are revisits that name it. A null payload counts as empty. A row
    without an id is always a response and is read back without one; rows that repeat an id each
    get their record. ``date`` is the time of capture, by default now. With ``compress`` every
    record is a gzip member of its own. An empty member follows each, because the text source
    puts a separator after every row.
    """
    time = F.current_timestamp() if date is None else date
    stamp = F.date_format(F.to_utc_timestamp(time, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
                        F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"), stamp.alias("date"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    rows = rows.join(first_holders(rows), ["id", "digest"], "left")
    end = b"" if not compress else b"\r\n\r\n"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, size = [], 0
        for batch in batches:
            for row in range(len(batch)):
                data = record(*(column[row].as_py() for column in batch.columns)) + end
                done.append(member(data) if compress else data)
                size += len(done[-1])
                if size > OUT_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(done, pa.binary())], ["value"])
                    done, size = [], 0
        yield pa.RecordBatch.from_arrays([pa.array(done, pa.binary())], ["value"])

    records = rows.select(F.col("id").cast("string"), "url", "payload", "digest", F.col("refers_to").cast("string"), "date")
    separator = member(b"").decode("latin-1") if compress else "\r\n\r\n"
    (records.mapInArrow(run, "value binary").select(F.col("value").cast("string"))
     .write.option("encoding", "ISO-8859-1").option("lineSep", separator).text(path))


# ---------------------------------------------------------------- reading

class Damaged(Exception):
    """A failed check; ``length`` is the extent of the damaged record where that is known."""

    def __init__(self, problem: str, length: int = 1):
        super().__init__(problem)
        self.length = length


class Held:
    """The unread bytes of a file, as far as they were needed; ``start`` is the place of the first."""

    def __init__(self, chunks: Iterator[bytes]):
        self.chunks, self.data, self.start = chunks, bytearray(), 0

    def reaches(self, size: int) -> bool:
        """Read on until ``size`` bytes are held; false if the file ends before."""
        while len(self.data) < size:
            chunk = next(self.chunks, None)
            if chunk is None:
                return False
            self.data += chunk
        return True

    def drop(self, size: int) -> None:
        del self.data[:size]
        self.start += size

    def find(self, mark: bytes, limit: int) -> int:
        """Place of the first ``mark`` within ``limit`` bytes, or -1."""
        seen = 0
        while (at := self.data.find(mark, seen, limit)) < 0:
            seen = max(0, len(self.data) - len(mark) + 1)
            if len(self.data) >= limit or not self.reaches(len(self.data) + 1):
                return -1
        return at


def read_record(held: Held) -> tuple[dict[str, str], bytes, int]:
    """Headers (names in lower case), block and length of the record that ``held`` starts with."""
    if not held.reaches(5) or not held.data.startswith(b"WARC/"):
        raise Damaged("no version line")
    head = held.find(b"\r\n\r\n", LONGEST_HEADER)
    if head < 0:
        raise Damaged("no end of the header")
    lines = re.sub(r"\r\n[ \t]+", " ", held.data[:head].decode("utf-8", "replace")).split("\r\n")[1:]
    fields = [line.partition(":") for line in lines]
    headers = {name.strip().lower(): value.strip() for name, _, value in fields}
    size = headers.get("content-length", "")
    if not (size.isascii() and size.isdigit()) or not all(colon for _, colon, _ in fields):
        raise Damaged("broken header")
    begin, end = head + 4, head + 4 + int(size)
    if int(size) > LONGEST:
        raise Damaged("length above the limit")
    if not held.reaches(end + 4):
        raise Damaged("cut off")
    if held.data[end:end + 4] != b"\r\n\r\n":
        raise Damaged("no end mark after the block")
    block = bytes(held.data[begin:end])
    digest = headers.get("warc-block-digest", "")
    if digest.startswith("sha256:") and digest[7:].lower() != hashlib.sha256(block).hexdigest():
        raise Damaged("wrong block digest", end + 4)
    return headers, block, end + 4


def inflated(held: Held) -> tuple[bytes, int]:
    """Content and length of the gzip member that ``held`` starts with."""
    unpacker, parts, size, at = zlib.decompressobj(31), [], 0, 0
    while not unpacker.eof:
        if not held.reaches(at + 1):
            raise Damaged("cut off")
        piece = bytes(held.data[at:at + READ_BYTES])
        try:
            parts.append(unpacker.decompress(piece, LONGEST))
        except zlib.error as error:
            raise Damaged("broken gzip member") from error
        at, size = at + len(piece), size + len(parts[-1])
        if size > LONGEST or unpacker.unconsumed_tail:
            raise Damaged("length above the limit")
    return b"".join(parts), at - len(unpacker.unused_data)


def read_next(held: Held) -> tuple[list[tuple[dict[str, str], bytes]], int]:
    """The records at the start of ``held``, several only within one gzip member, and their length in the file."""
    if not held.reaches(2) or not held.data.startswith(b"\x1f\x8b"):
        headers, block, length = read_record(held)
        return [(headers, block)], length
    content, length = inflated(held)
    inner, found = Held(iter([content])), []
    while inner.reaches(1):
        try:
            headers, block, used = read_record(inner)
        except Damaged as error:
            raise Damaged(str(error), length) from error
        found.append((headers, block))
        inner.drop(used)
    return found, length


def salvage(chunks: Iterator[bytes]) -> Iterator[tuple]:
    """(start, length, problem, headers, block) of all sound records of a file and of the gaps between them."""
    held, gap = Held(chunks), None
    mark = re.compile(rb"\x1f\x8b\x08|WARC/\d")
    while held.reaches(1):
        try:
            found, length = read_next(held)
        except Damaged as error:
            gap = gap or (held.start, str(error))
            held.drop(error.length)
            while not (at := mark.search(held.data)):
                held.drop(max(0, len(held.data) - 5))
                if not held.reaches(len(held.data) + 1):
                    break
            held.drop(at.start() if at else len(held.data))
            continue
        if gap and found:
            yield gap[0], held.start - gap[0], gap[1], None, None
            gap = None
        for headers, block in found:
            yield held.start, length, None, headers, block
        held.drop(length)
    if gap:
        yield gap[0], held.start - gap[0], gap[1], None, None


def file_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, bytes]]:
    """(file, file size, bytes) in file order; the bytes of neighbouring rows lie end to end in an Arrow batch."""
    for batch in batches:
        at = 0
        while at < len(batch):
            file = batch.column(1)[at]
            end = len(batch) if batch.column(1)[len(batch) - 1] == file else at + 1
            while end < len(batch) and batch.column(1)[end] == file:
                end += 1
            lines = batch.column(0).slice(at, end - at).cast(pa.large_binary())
            offsets = memoryview(lines.buffers()[1]).cast("q")[lines.offset:lines.offset + len(lines) + 1]
            yield file.as_py(), batch.column(2)[at].as_py(), bytes(memoryview(lines.buffers()[2])[offsets[0]:offsets[-1]])
            at = end


def within(chunks: Iterator[tuple[str, int, bytes]]) -> Iterator[bytes]:
    """The bytes of one file, without the line feed that its last line got but need not have."""
    place = 0
    for _, file_size, chunk in chunks:
        yield chunk[:file_size - place]
        place += len(chunk)


def read_archives(spark: SparkSession, path: str, suffix: str = ".txt") -> DataFrame:
    """All sound records of the WARC files in ``path`` whose names end in ``suffix``, and the damaged gaps.

    Files may be plain or gzipped record by record; for crawl archives pass ``.warc.gz``. Columns:
    file, start and length in bytes, problem (null for a record), headers (names in lower case),
    http (the HTTP header of the block, null if it has none) and payload. In a gap only the first
    four are set. A record of over ``LONGEST`` bytes counts as damaged. After a broken header, a
    whole record inside the damaged one's payload can't be told from an archived one.
    """
    # The pass-through codec keeps Spark from unpacking or splitting a file. Some Hadoop builds move its setting.
    name = "io.compress.passthrough.extension"
    lines = (spark.read.option("io.compression.codecs", "org.apache.hadoop.io.compress.PassthroughCodec")
             .option(name, suffix).option(f"org.apache.hadoop.shaded.{name}", suffix)
             .option("lineSep", "\n").option("pathGlobFilter", f"*{suffix}").text(path))
    lines = lines.select(F.concat(F.col("value").cast("binary"), F.lit(b"\n")).alias("line"),
                         F.col("_metadata.file_path"), F.col("_metadata.file_size"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("file", pa.string()), ("start", pa.int64()), ("length", pa.int64()), ("problem", pa.string()),
                            ("headers", pa.map_(pa.string(), pa.string())), ("http", pa.string()), ("payload", pa.binary())])
        rows, size = [], 0
        for file, chunks in itertools.groupby(file_chunks(batches), key=lambda chunk: chunk[0]):
            for start, length, problem, headers, block in salvage(within(chunks)):
                http = None
                if headers and headers.get("content-type", "").startswith("application/http"):
                    head, _, block = block.partition(b"\r\n\r\n")
                    http = head.decode("latin-1")
                rows.append((file, start, length, problem, headers and list(headers.items()), http, block))
                size += len(block or b"")
                if size > OUT_BYTES or len(rows) > 5000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return lines.mapInArrow(run, RECORDS)


def page_records(records: DataFrame) -> DataFrame:
    """The pages that ``write_archives`` stored: page_id, payload_bytes, payload_digest, record_type, refers_to.

    Of a response, size and digest are taken from the payload itself; a revisit states them in its headers.
    """
    kept = F.col("headers")["warc-type"] == "response"

    def key(name: str) -> Column:
        return F.regexp_extract(F.col("headers")[name], "^<urn:page:(.*)>$", 1).try_cast("long")

    stated = F.regexp_extract("http", r"(?i)\ncontent-length: *(\d+)", 1).try_cast("long")
    return records.where("problem is null").select(
        key("warc-record-id").alias("page_id"),
        F.when(kept, F.octet_length("payload").cast("long")).otherwise(stated).alias("payload_bytes"),
        F.when(kept, F.sha2("payload", 256)).otherwise(F.substring_index(F.col("headers")["warc-payload-digest"], ":", -1))
        .alias("payload_digest"),
        F.col("headers")["warc-type"].alias("record_type"), key("warc-refers-to").alias("refers_to"))
