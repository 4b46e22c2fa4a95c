"""Web archives (WARC) compressed record by record with a Zstandard dictionary.

An archive starts with a skippable frame that holds a dictionary built from its
own records. One frame for each record follows, so any record can be read by
itself. Records of equal payloads are stored once; the others revisit it.
"""

from collections.abc import Iterator

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.common import materialise

DICTIONARY_FRAME = 0x184D2A5D
#: An empty skippable frame, which readers pass over. Spark's text writer ends each row with it.
END_FRAME = "P*M\x18\0\0\0\0"
ARCHIVE_BYTES = 24 << 20
DICTIONARY_BYTES = 64 << 10
#: The dictionary is trained on an archive's first records up to this size.
TRAINING_BYTES = 4 << 20
LEAST_REVISITED = 100
READ_BYTES = 4 << 10
LEVEL = 6


def with_originals(pages: DataFrame, least: int = LEAST_REVISITED) -> DataFrame:
    """Add ``payload`` bytes, ``digest`` and, for revisits, ``refers_to`` (the smallest ``page_id`` with an equal payload)."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.unhex(F.sha2("payload", 256)))
    repeated = (
        rows.filter(F.octet_length("payload") >= least)
        .groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).filter("n > 1").drop("n")
    )
    revisits = F.when(F.col("page_id").isNull() | (F.col("page_id") > F.col("first_id")), F.col("first_id"))
    return rows.join(materialise(repeated, "repeated-payloads"), "digest", "left").withColumn("refers_to", revisits).drop("first_id")


def record(page_id: int | None, url: str | None, payload: bytes, digest: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record. A revisit keeps the HTTP header, with the payload's length, and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    uri = "".join((url or "").split()) or f"urn:page:{page_id}"
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}", f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: sha256:{digest.hex()}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def archive(records: list[bytes]) -> bytes:
    """Compress records into one archive. Too few or too small ones give no dictionary and no leading frame."""
    import zstandard

    sample, held = [], 0
    for r in records:
        if held >= TRAINING_BYTES:
            break
        sample.append(r[: DICTIONARY_BYTES * 2])
        held += len(sample[-1])
    out, dictionary = [], None
    try:
        dictionary = zstandard.train_dictionary(min(DICTIONARY_BYTES, held // 8), sample, k=256, d=8)
        body = dictionary.as_bytes()
        out = [DICTIONARY_FRAME.to_bytes(4, "little"), len(body).to_bytes(4, "little"), body]
    except (zstandard.ZstdError, ValueError):
        dictionary = None
    compress = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_checksum=True).compress
    return b"".join([*out, *map(compress, records)])


def write_archives(pages: DataFrame, path: str, date: str = "2026-01-01T00:00:00Z") -> None:
    """Write every page as a WARC record into the archives of the new folder ``path``.

    Of equal payloads of 100 bytes or more, the one with the smallest
    ``page_id`` is a response and others revisit it; smaller ones are all
    responses, as are equal pages without any id. A null html is an empty payload, a
    null url becomes the page's URN, white space in urls is left out, repeated
    rows each get a record, an empty table gives no archive. Other columns
    aren't read. An archive holds up to 24 MiB of records, or one longer one.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        ready = lambda: pa.record_batch([pa.array([archive(held)], pa.binary())], names=["archive"])
        for batch in batches:
            for row in zip(*(batch[c] for c in ("page_id", "url", "payload", "digest", "refers_to"))):
                r = record(*(x.as_py() for x in row), date)
                if held and size + len(r) > ARCHIVE_BYTES:
                    yield ready()
                    held, size = [], 0
                held.append(r)
                size += len(r)
        if held:
            yield ready()

    rows = with_originals(pages).select("page_id", "url", "payload", "digest", "refers_to")
    # The text writer copies bytes as they are; one row a file makes each archive a file that Spark commits.
    archives = rows.mapInArrow(build, "archive binary").select(F.col("archive").cast("string"))
    archives.write.option("maxRecordsPerFile", 1).option("lineSep", END_FRAME).text(path)


def parse(data: bytes) -> dict:
    """Fields of one record; the payload's own length and digest where the record holds it."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    number = lambda name: int(x) if (x := fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")) else None
    size = int(http.rpartition(b"Content-Length: ")[2])
    if fields["WARC-Type"] == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"record {fields['WARC-Record-ID']}: the payload doesn't match its digest")
    return {
        "page_id": number("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"], "payload_bytes": size,
        "payload_digest": digest, "refers_to": number("WARC-Refers-To"), "payload": payload if fields["WARC-Type"] == "response" else None,
    }


def records_of(data: bytes) -> Iterator[bytes]:
    """The records of an archive, decompressed one by one."""
    import zstandard

    view, at, dictionary = memoryview(data), 0, None
    if int.from_bytes(view[:4], "little") == DICTIONARY_FRAME:
        size = int.from_bytes(view[4:8], "little")
        dictionary, at = zstandard.ZstdCompressionDict(view[8 : 8 + size]), 8 + size
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    while at < len(view):
        if int.from_bytes(view[at : at + 4], "little") & 0xFFFFFFF0 == 0x184D2A50:
            at += 8 + int.from_bytes(view[at + 4 : at + 8], "little")
            continue
        one, parts = decompressor.decompressobj(), []
        while not one.eof:
            parts.append(one.decompress(view[at : at + READ_BYTES]))
            at += READ_BYTES
        at = min(at, len(view)) - len(one.unused_data)
        yield b"".join(parts)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read the records of all archives in ``path``; payloads of responses are checked against their digests."""
    names = ["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", *["payload"] * payloads]
    types = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "refers_to": pa.int64(), "payload": pa.binary()}
    schema = pa.schema([(n, types.get(n, pa.string())) for n in names])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows, size = [], 0
                for data in records_of(content.as_buffer()):
                    rows.append({k: v for k, v in parse(data).items() if k in names})
                    size += len(data) if payloads else 200
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = {pa.int64(): "long", pa.string(): "string", pa.binary(): "binary"}
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(read, ", ".join(f"{f.name} {kinds[f.type]}" for f in schema))
