"""Write crawled pages to Zstandard-compressed WARC archives and read such archives back.

An archive starts with a skippable frame that holds the dictionary of all
others; then every record is a frame of its own, so a reader can start at any
record.  A page whose payload was seen under a smaller page id is written as a
revisit: headers only, with the digest and length of the payload it repeats.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.files import attempt_path, open_input, open_output
from tillroll.session import run_dir
from tillroll.sources.tables import table_path

#: Smaller payloads are always written out.
LEAST_REVISIT = 100

DICTIONARY_FRAME = 0x184D2A5D.to_bytes(4, "little")
ZSTD_FRAME = 0xFD2FB528.to_bytes(4, "little")
DICTIONARY_BYTES = 32_768
#: Payload that a task looks at to train its archive's dictionary.
TRAINING_BYTES = 1_000_000
READ_BYTES = 262_144

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(row: dict, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['bytes']}\r\n\r\n"
    block = http.encode() + (row["html"] or "").encode()
    key = "" if row["page_id"] is None else row["page_id"]
    headers = {
        "WARC-Type": "response" if row["refers_to"] is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{key}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if row["url"] is not None:
        headers["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row["url"])
    if row["refers_to"] is not None:
        headers |= {"WARC-Refers-To": f"<urn:page:{row['refers_to']}>", "WARC-Profile": REVISIT_PROFILE}
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _dictionary(records: list[bytes]):
    """A dictionary trained on some records; None if they are too few to train on."""
    import zstandard

    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=256, d=8)
    except zstandard.ZstdError:
        return None


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for every row of ``pages`` (``page_id, url, html``); returns ``path, records`` per archive.

    Of pages with equal payloads of at least ``LEAST_REVISIT`` bytes, the one
    with the smallest id is a response and the others revisit it.  A missing
    payload is empty.
    """
    import zstandard

    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    hashed = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    repeated = (
        hashed.where(F.octet_length("html") >= LEAST_REVISIT)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("pages"))
        .where("pages > 1")
        .select("digest", "first")
    )
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    rows = hashed.join(repeated, "digest", "left").select(
        "page_id",
        "url",
        F.when(refers_to.isNull(), F.col("html")).alias("html"),
        F.octet_length("html").alias("bytes"),
        "digest",
        refers_to.alias("refers_to"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_record(row, date) for batch in batches for row in batch.to_pylist())
        first, size = [], 0
        while size < TRAINING_BYTES and (record := next(records, None)):
            first.append(record)
            size += len(record)
        if not first:
            return
        trained = _dictionary(first)
        frames = zstandard.ZstdCompressor(level=3, dict_data=trained, write_checksum=True)
        path, count = attempt_path(folder, ".warc.zst"), 0
        with open_output(path) as file:
            if trained:
                raw = trained.as_bytes()
                file.write(DICTIONARY_FRAME + len(raw).to_bytes(4, "little") + raw)
            for group in (first, records):
                for record in group:
                    file.write(frames.compress(record))
                    count += 1
        yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})

    rows.mapInArrow(write, "path string, records long").write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def read_frames(path: str) -> Iterator[bytes]:
    """The content of each frame of an archive, one record each."""
    import zstandard

    with open_input(path) as file:
        head, trained = file.read(8), None
        if head[:4] == DICTIONARY_FRAME:
            raw = file.read(int.from_bytes(head[4:], "little"))
            if raw[:4] == ZSTD_FRAME:  # the dictionary itself may be compressed
                raw = zstandard.ZstdDecompressor().decompressobj().decompress(raw)
            trained, head = zstandard.ZstdCompressionDict(raw), b""
        frames = zstandard.ZstdDecompressor(dict_data=trained)
        left = head
        while left or (left := file.read(READ_BYTES)):
            frame, parts = frames.decompressobj(), []
            while not frame.eof:
                if not left and not (left := file.read(READ_BYTES)):
                    raise ValueError(f"{path} ends within a record")
                parts.append(frame.decompress(left))
                left = frame.unused_data if frame.eof else b""
            yield b"".join(parts)


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers (names in lower case) and payload of a record whose lengths add up."""

    def split(block: bytes, start: bytes) -> tuple[dict[str, str], bytes]:
        head, end, rest = block.partition(b"\r\n\r\n")
        first, *lines = head.split(b"\r\n")
        pairs = [line.decode().partition(":") for line in lines]
        if not end or not first.startswith(start) or any(not colon for _, colon, _ in pairs):
            raise ValueError(f"not a {start.decode()} header: {head[:80]!r}")
        return {name.strip().lower(): value.strip() for name, _, value in pairs}, rest

    warc, rest = split(record, b"WARC/")
    if missing := {"warc-type", "warc-record-id", "warc-date", "content-length"} - warc.keys():
        raise ValueError(f"a record lacks {sorted(missing)}")
    length = int(warc["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{warc['warc-record-id']} has {len(rest) - 4} bytes instead of {length}")
    http, payload = split(rest[:length], b"HTTP/")
    if warc["warc-type"] == "response":
        digest = "sha256:" + hashlib.sha256(payload).hexdigest()
        if len(payload) != int(http["content-length"]) or digest != warc["warc-payload-digest"]:
            raise ValueError(f"the payload of {warc['warc-record-id']} is not the one announced")
    return warc, http, payload


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the archives named in ``path``.

    Returns ``page_id, url, record_type, refers_to, payload_bytes,
    payload_digest`` and, if asked for, the ``payload``; length and digest of a
    revisit are those of the payload it repeats.  A damaged record is an error.
    """

    def number(urn: str | None) -> int | None:
        digits = (urn or "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            for record in read_frames(path):
                warc, http, payload = parse_record(record)
                rows.append({
                    "page_id": number(warc["warc-record-id"]),
                    "url": warc.get("warc-target-uri"),
                    "record_type": warc["warc-type"],
                    "refers_to": number(warc.get("warc-refers-to")),
                    "payload_bytes": int(http["content-length"]),
                    "payload_digest": warc["warc-payload-digest"].removeprefix("sha256:"),
                    "payload": payload if payloads else None,
                })
                held += 500 + len(payload) * payloads
                if held > 8_000_000:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
         ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
    )
    records = archives.select("path").repartition(max(1, archives.count())).mapInArrow(
        read,
        "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string,"
        " payload binary",
    )
    return records if payloads else records.drop("payload")


def warc_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages and read every record back."""
    pages = spark.read.parquet(table_path(base_dir, "pages"))
    archives = write_archives(pages, run_dir(spark, "warc"))
    return read_archives(archives, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
