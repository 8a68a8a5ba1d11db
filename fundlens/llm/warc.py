"""Read and write Zstandard-compressed web archives (``.warc.zst``).

Spark lists the files, and tasks stream them one frame at a time through Arrow's file systems, so
memory is bounded by the largest record. Large files are split at frame boundaries and decoded by
multiple tasks.
"""

import hashlib
import io
import re
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fundlens.functions.columns import column
from fundlens.llm import warc_format
from fundlens.llm.tasks import Batches, map_batches, sub_batch_slices, utf8_bytes
from fundlens.llm.warc_format import CorruptArchiveError
from fundlens.operators.joins import skew_join
from fundlens.operators.ordering import top_per_group
from fundlens.session import parallelism
from fundlens.sources.files import Location
from fundlens.sources.scratch import materialise, release

SPLIT_BYTES = 2 * 1024**3
MAX_RECORD_BYTES = 1024**3

# The standard WARC profile URI for a revisit whose payload matches an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BATCH_BYTES = 4 * 1024**2
_SAMPLE_BYTES = 1024**2
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)


def read_archives(
    spark: SparkSession,
    path: str,
    *,
    strict: bool = True,
    split_bytes: int = SPLIT_BYTES,
    largest_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read an archive, or all ``.warc.zst`` files under a directory, as one row per record.

    Columns: the ``archive`` and the ``offset`` of the record's frame, ``record_id``,
    ``record_type``, ``url``, all ``headers`` keyed by lowercase name, the ``http_head``, and the
    stored ``payload`` with its ``payload_bytes`` and SHA-256 ``payload_digest``.

    Frame checksums, version, headers, date, length and digests are validated. Corruption fails the
    read in ``strict`` mode; otherwise it produces a row with the reason in ``error``. Reading
    continues after a corrupt record, but not after corrupt framing. Records larger than
    ``largest_record_bytes`` are treated as corrupt to guard against decompression bombs. Empty
    files and directories produce no rows.

    Archives on a file system that Arrow cannot open are loaded whole, and must be under 2 GB each.
    """
    reader = spark.read.format("binaryFile").options(recursiveFileLookup=True)
    files = reader.load(path, pathGlobFilter="*.warc.zst")
    split_columns = [
        F.col("path").alias("archive"),
        F.lit(0).alias("start"),
        F.col("length").alias("end"),
    ]
    if _arrow_can_open(Location(spark, path).absolute()):
        splits = files.where(F.col("length") <= split_bytes).select(*split_columns)
        large_files = files.where(F.col("length") > split_bytes).select(*split_columns)
        if not large_files.isEmpty():
            schema = "archive string, start long, end long"
            frame_splits = map_batches(
                large_files, partial(_split_at_frames, split_bytes), schema
            )
            splits = splits.union(
                frame_splits.repartition(parallelism(spark), "archive", "start")
            )
    else:
        splits = files.select(*split_columns, "content")
    decode = partial(_decode_splits, strict, largest_record_bytes)
    return map_batches(splits, decode, from_arrow_schema(_RECORD_SCHEMA).toDDL())


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with the given columns of the record each revisit refers to.

    The struct is null for non-revisit records and when the original is not in ``records``. The
    input is scanned several times, so materialise it first.
    """
    target = F.when(
        F.col("record_type") == "revisit", F.col("headers")["warc-refers-to"]
    )
    with_target = records.drop("original").withColumn("_target", target)
    revisits = with_target.where("_target IS NOT NULL")
    candidates = records.select(
        F.col("record_id").alias("_target"),
        "archive",
        "offset",
        F.struct(*columns).alias("original"),
    ).join(revisits.select("_target").distinct(), "_target")
    deduplicated = top_per_group(candidates, ["_target"], ["archive", "offset"], 1)
    originals = materialise(deduplicated.select("_target", "original"))
    record_keys = ["archive", "offset"]
    resolved = skew_join(
        revisits, originals, ["_target"], spread_by=record_keys, how="left"
    )
    other_records = with_target.where("_target IS NULL")
    return resolved.unionByName(other_records, allowMissingColumns=True).drop("_target")


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> int:
    """Write one record per row to a new or empty directory and return the record count.

    Each task writes an archive with its own dictionary to a temporary file and renames it on
    completion, so a retried task replaces its earlier attempt. ``_SUCCESS`` is written last.

    Payloads of at least ``revisit_bytes`` are deduplicated: the page with the smallest id is stored
    as a response and the others as revisits of it. Null ids sort last, and tied rows are all
    responses. The id is stored in the ``WARC-Page-ID`` header. Null HTML becomes an empty payload,
    a missing URL becomes ``about:blank``, and whitespace in a URL is percent-encoded. Other columns
    are ignored, and empty input produces no archive.
    """
    spark = pages.sparkSession
    target = Location(spark, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    payload = utf8_bytes(html_column)
    rows = pages.select(
        column(id_column).cast("long").alias("page_id"),
        column(url_column).alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    duplicates = materialise(
        rows.where(F.length("payload") >= revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    with_first_id = skew_join(
        rows, duplicates, ["digest"], spread_by=["page_id", "url"], how="left"
    )
    timestamp = (captured_at or datetime.now()).astimezone(timezone.utc)
    write = partial(
        _write_archive, target.absolute(), f"{timestamp:%Y-%m-%dT%H:%M:%SZ}"
    )
    (record_count,) = (
        map_batches(with_first_id, write, "records long").agg(F.sum("records")).first()
    )
    Location(spark, f"{folder}/_SUCCESS").write_text("")
    release(duplicates)
    return record_count or 0


def _resolve_file_system(location: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path for Arrow. Spark paths are unescaped and may use ``s3a`` or ``s3n``."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", location), safe="/:@"))


def _arrow_can_open(location: str) -> bool:
    try:
        _resolve_file_system(location)
    except (OSError, pa.ArrowException):
        return False
    return True


def _open_archive(split: dict) -> BinaryIO:
    if "content" in split:
        return io.BytesIO(split["content"])
    fs, path = _resolve_file_system(split["archive"])
    return io.BufferedReader(fs.open_input_file(path), _SAMPLE_BYTES)


def _iter_rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for row_idx in range(len(batch)):
            yield from batch.slice(row_idx, 1).to_pylist()


def _split_at_frames(size: int, batches: Batches) -> Batches:
    for split in _iter_rows(batches):
        starts = [0]
        with _open_archive(split) as stream:
            try:
                for offset, _ in warc_format.iter_frames(stream, 0, split["end"]):
                    if offset - starts[-1] >= size // 2 + 1:
                        starts.append(offset)
            except CorruptArchiveError:
                # The task that decodes the last split will hit the same error and report it.
                pass
        bounds = {"start": starts, "end": [*starts[1:], split["end"]]}
        yield pa.record_batch({"archive": [split["archive"]] * len(starts), **bounds})


def _decode_splits(strict: bool, limit: int, batches: Batches) -> Batches:
    rows, size = [], 0
    for split in _iter_rows(batches):
        for record in _read_records(split, limit):
            if strict and "error" in record:
                raise CorruptArchiveError(
                    "{archive}, byte {offset}: {error}".format(**split, **record)
                )
            rows.append({"archive": split["archive"], **record})
            size += record.get("payload_bytes", 0) + 1024
            if size >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _read_records(split: dict, limit: int) -> Iterator[dict]:
    next_offset = split["start"]
    with _open_archive(split) as stream:
        try:
            decompressor = warc_format.read_dictionary(stream)
            for offset, frame in warc_format.iter_frames(
                stream, split["start"], split["end"]
            ):
                yield {"offset": offset, **_decode_record(decompressor, frame, limit)}
                next_offset = offset + len(frame)
        except CorruptArchiveError as error:
            yield {"offset": next_offset, "error": f"{error}; the rest is unread"}


def _decode_record(decompressor, frame: bytes, limit: int) -> dict:
    try:
        record = warc_format.decompress(decompressor, frame, limit)
        headers, http_head, payload = warc_format.parse_record(record)
    except CorruptArchiveError as error:
        return {"error": str(error)}
    return {
        "record_id": headers["warc-record-id"],
        "record_type": headers["warc-type"],
        "url": headers.get("warc-target-uri"),
        "headers": list(headers.items()),
        "http_head": http_head.decode("latin-1"),
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": hashlib.sha256(payload).hexdigest(),
    }


def _write_archive(folder: str, date: str, batches: Batches) -> Batches:
    name = f"part-{TaskContext.get().partitionId():05d}.warc.zst"
    pages = (
        page
        for batch in batches
        for row_slice in sub_batch_slices(batch["payload"])
        for page in batch[row_slice].to_pylist()
    )
    records = (_format_page_record(page, date) for page in pages)
    samples, size = [], 0
    while size < _SAMPLE_BYTES and (record := next(records, None)):
        samples.append(record)
        size += len(record)
    if not samples:
        return
    fs, path = _resolve_file_system(folder)
    fs.create_dir(path)
    temp_path = f"{path}/.{name}.{uuid4().hex}"
    count = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_SAMPLE_BYTES
    ) as stream:
        compressor = warc_format.start_archive(stream, samples)
        for record in chain(samples, records):
            stream.write(compressor.compress(record))
            count += 1
    fs.move(temp_path, f"{path}/{name}")
    yield pa.record_batch({"records": [count]})


def _format_page_record(page: dict, date: str) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        return "<{}>".format(
            uuid5(NAMESPACE_URL, f"{date}/{page_id}/{page['digest']}").urn
        )

    is_revisit = page["first_id"] not in (None, page["page_id"])
    url = re.sub(
        r"[\x00-\x20]", lambda match: quote(match[0]), page["url"] or "about:blank"
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(page["first_id"]) if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
    }
    block = _HTTP_HEAD % len(page["payload"]) + (b"" if is_revisit else page["payload"])
    return warc_format.format_record(headers, block)
