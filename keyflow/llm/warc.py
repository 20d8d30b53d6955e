"""Web archives: WARC files whose records share a Zstandard dictionary.

Pages of one site repeat each other's markup, which compressing each record
alone cannot use. So every archive begins with a skippable frame that holds a
dictionary built from the archive's own records. Each record follows as a frame
of its own, so a reader can start at any of them, and tools that know nothing
of the dictionary frame skip it.

Equal payloads of at least ``MIN_REVISIT_BYTES`` are stored once: the page with
the smallest id has a ``response`` record, the others a ``revisit`` that refers
to it. Smaller payloads are always stored, and so are pages without an id. Rows
that repeat an id and payload get a record each. A null payload is empty.
"""

from __future__ import annotations

import io
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.tables import stored
from keyflow.sinks.lines import filesystem, qualified

MIN_REVISIT_BYTES = 100
#: An archive is closed when its records reach this size; its writer and reader hold it whole.
ARCHIVE_BYTES = 32 << 20
#: A dictionary's size: a sixteenth of its archive's records, up to this.
DICTIONARY_BYTES = 112_640
#: The dictionary is built from records spread evenly over the archive, of about this size together.
SAMPLE_BYTES = 4 << 20
DICTIONARY_FRAME = 0x184D2A5D
LEVEL = 3

RECORD_SCHEMA = ("record_id string, record_type string, target_uri string, payload binary, payload_bytes long, "
                 "payload_digest string, refers_to string")
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _lines(first: str, fields: dict[str, str | int | None]) -> bytes:
    text = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"{first}\r\n{text}\r\n".encode()


def _record(record_id: str, url: str | None, date: str, payload: bytes, digest: str, original: str | None) -> bytes:
    """A response record, or with ``original`` a revisit, which has the response's HTTP header but no payload."""
    block = _lines("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=UTF-8", "Content-Length": len(payload)})
    block += b"" if original else payload
    head = _lines("WARC/1.1", {
        "WARC-Type": "revisit" if original else "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or record_id),
        "WARC-Profile": _PROFILE if original else None, "WARC-Refers-To": f"<{original}>" if original else None,
        "WARC-Payload-Digest": f"sha256:{digest}", "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block)})
    return head + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> bytes:
    """A dictionary of the strings that ``records`` share, or of the records themselves if they are too few to tell."""
    total = sum(map(len, records))
    size, step = max(256, min(DICTIONARY_BYTES, total // 16)), max(1, total // SAMPLE_BYTES)
    samples = records[::step]
    try:
        return zstandard.train_dictionary(size, samples, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def pack_archive(records: list[bytes]) -> bytes:
    """An archive's bytes: the dictionary in a skippable frame, then each record as a frame of its own."""
    dictionary = build_dictionary(records)
    shared = zstandard.ZstdCompressionDict(dictionary)
    shared.precompute_compress(level=LEVEL)
    compress = zstandard.ZstdCompressor(level=LEVEL, dict_data=shared).compress
    return b"".join([struct.pack("<II", DICTIONARY_FRAME, len(dictionary)), dictionary, *map(compress, records)])


def unpack_archive(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of an archive, with or without a dictionary."""
    magic, size = struct.unpack_from("<II", archive) if len(archive) >= 8 else (0, 0)
    shared = None
    if magic == DICTIONARY_FRAME:
        dictionary = archive[8:8 + size]
        if dictionary[:4] == zstandard.FRAME_HEADER:  # the dictionary may itself be compressed
            dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
        shared, archive = zstandard.ZstdCompressionDict(dictionary), memoryview(archive)[8 + size:]
    reader = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=shared).stream_reader(archive, read_across_frames=True))
    while line := reader.readline():
        if line.strip():
            fields = _fields(reader)
            yield fields, reader.read(int(fields["content-length"]))


def _fields(lines: io.BufferedIOBase) -> dict[str, str]:
    fields = {}
    while line := lines.readline().strip():
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def revisits(pages: DataFrame) -> DataFrame:
    """``page_id, digest, original`` for each page whose payload an earlier id has too."""
    digests = pages.where(F.octet_length("payload") >= MIN_REVISIT_BYTES).select("page_id", "digest")
    # Written first, so that the join can split a payload with very many copies.
    first = stored(digests.groupBy("digest").agg(F.min("page_id").alias("original"), F.count("*").alias("n"))
                   .where("n > 1").drop("n"), "warc-originals")
    return digests.join(first, "digest").where("page_id > original").select("page_id", "digest", "original").distinct()


def write_archives(pages: DataFrame, folder: str, date: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write a record per page to archives in ``folder``; returns ``path, n_records, n_bytes`` of each archive.

    ``folder`` must be one that all executors reach. A task writes each archive
    under a hidden name and then moves it to its own, so a repeated attempt
    replaces what the first one left. ``date`` is the records' capture time.
    """
    spark = pages.sparkSession
    folder = qualified(spark, folder)
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"),
                        F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    marked = rows.join(revisits(rows), ["page_id", "digest"], "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = filesystem(folder)
        files.create_dir(base, recursive=True)
        part, number, records, held = TaskContext.get().partitionId(), 0, [], 0

        def close() -> pa.RecordBatch:
            name, data = f"pages-{part:05d}-{number:05d}.warc.zst", pack_archive(records)
            with files.open_output_stream(hidden := f"{base}/.{name}.{uuid.uuid4().hex}") as out:
                out.write(data)
            files.move(hidden, f"{base}/{name}")
            return pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "n_records": [len(records)], "n_bytes": [len(data)]})

        for batch in batches:
            for page, digest, url, payload, original in zip(*(batch.column(c) for c in ("page_id", "digest", "url", "payload", "original"))):
                name = f"urn:page:{page}" if page.is_valid else f"urn:uuid:{uuid.uuid4()}"
                records.append(_record(name, url.as_py(), date, payload.as_py(), digest.as_py(),
                                       f"urn:page:{original}" if original.is_valid else None))
                held += len(records[-1])
                if held >= archive_bytes:
                    yield close()
                    number, records, held = number + 1, [], 0
        if records:
            yield close()

    return stored(marked.mapInArrow(write, "path string, n_records long, n_bytes long"), "warc-archives")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives in ``folder``.

    A revisit has no payload; its size and digest are those of the payload that
    it leaves out, and ``refers_to`` is the id of the record that has it.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
                            ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("refers_to", pa.string())])
        for batch in batches:
            for archive in batch.column("content"):
                rows, held = [], 0
                for fields, block in unpack_archive(archive.as_buffer().to_pybytes()):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    http = _fields(io.BytesIO(http.partition(b"\r\n")[2]))
                    kind, refers = fields["warc-type"], fields.get("warc-refers-to")
                    rows.append({
                        "record_id": fields["warc-record-id"].strip("<>"), "record_type": kind,
                        "target_uri": fields.get("warc-target-uri"), "payload": None if kind == "revisit" else payload,
                        "payload_bytes": int(http.get("content-length", len(payload))) if kind == "revisit" else len(payload),
                        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha256:") or None,
                        "refers_to": refers and refers.strip("<>")})
                    held += len(block)
                    if held > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder)
    return files.select("content").mapInArrow(parse, RECORD_SCHEMA)
