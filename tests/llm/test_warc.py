"""Tests for reading and writing WARC archives. The records and their corruption are synthetic."""

import base64
import hashlib
import io
import random
import struct
from collections import Counter

import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PySparkException

from fundlens.llm import queries, warc, warc_format
from fundlens.llm.warc import read_archives, write_archives
from tests.llm import corpus
from tests.llm.corpus import collect_multiset, generate_text, sha256


def pages(spark, rows):
    return corpus.make_dataframe(
        spark, rows, page_id=pa.int64(), html=pa.string(), url=pa.string()
    )


def record(payload: bytes) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest())
    return (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x>\r\n"
        b"WARC-Date: 2024-01-02T03:04:05Z\r\nWARC-Target-URI:\r\n http://a.test/\r\n"
        b"WARC-Block-Digest: sha1:%s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
    ) % (digest, len(payload), payload)


def make_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def expected_listing(rows: list[tuple]) -> Counter:
    listing = Counter()
    for page_id, html, *_ in rows:
        size = len((html or "").encode())
        matching_ids = [
            other_id
            for other_id, other_html, *_ in rows
            if other_html == html and other_id is not None
        ]
        original_id = min(matching_ids, default=None) if size >= 100 else page_id
        record_fields = (
            ("response", None) if page_id == original_id else ("revisit", original_id)
        )
        listing[(page_id, size, sha256(html or ""), *record_fields)] += 1
    return listing


def test_query_writes_archives_readable_by_standard_zstd_decoder(
    spark, small_dir, tmp_path
):
    rows = corpus.read_stored_rows(small_dir, "pages", "page_id", "html")
    output_dir = tmp_path / "web archives 100%"
    assert collect_multiset(
        queries.archived_pages(spark, small_dir, str(output_dir))
    ) == expected_listing(rows)

    (archive,) = (file.read_bytes() for file in output_dir.glob("*.warc.zst"))
    magic, size = struct.unpack_from("<II", archive)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archive[8 : 8 + size])
    )
    decoder = zstandard.ZstdDecompressor(dict_data=dictionary)
    content = decoder.stream_reader(archive[8 + size :], read_across_frames=True).read()
    assert magic == 0x184D2A5D and all(html.encode() in content for _, html in rows)


def test_edge_case_rows_and_revisit_records(spark, tmp_path, no_broadcast):
    rows = [
        (1, None),
        (2, ""),
        (3, "a" * 99),
        (4, "a" * 99),
        (6, "é" * 50),
        (5, "é" * 50),
    ]
    rows += [
        (5, "é" * 50),
        (None, "é" * 50),
        (None, "b" * 100),
        (7, generate_text(0, 300_000)),
    ]
    rows += [(8, "\r\n\r\nWARC/1.1\r\n\r\n", "http://a.test/ x\r\nWARC-Type: revisit")]
    rows += [(key, generate_text(1, 50)) for key in range(10, 400)]
    pages(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    assert collect_multiset(
        queries.archived_pages(spark, str(tmp_path))
    ) == expected_listing(rows)


def test_empty_table_and_non_empty_output_dir(spark, tmp_path):
    pages(spark, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert queries.archived_pages(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, []), str(tmp_path))


@pytest.mark.parametrize("way", ["streamed", "split", "through Spark"])
def test_all_read_modes_handle_external_and_corrupt_archives(
    spark, tmp_path, monkeypatch, way
):
    payloads = [generate_text(seed, 40).encode() for seed in range(200)]
    dictionary = zstandard.train_dictionary(4096, list(map(record, payloads)))
    payloads += [b"", bytes(400_000), random.Random(0).randbytes(300_000)]
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, write_checksum=True
    ).compress
    frames = [compress(record(payload)) for payload in payloads]
    bad_checksum_frame = frames[0][:-1] + bytes([frames[0][-1] ^ 1])
    frames[100:100] = [
        make_skippable_frame(0x184D2A50, b"notes"),
        bad_checksum_frame,
        compress(record(b"a") * 2),
    ]
    dictionary_frame = make_skippable_frame(0x184D2A5D, dictionary.as_bytes())
    (tmp_path / "a.warc.zst").write_bytes(
        dictionary_frame + b"".join(frames) + frames[0][:-9]
    )
    (tmp_path / "plain.warc.zst").write_bytes(
        zstandard.compress(record(b"no dictionary"))
    )
    (tmp_path / "empty.warc.zst").touch()

    monkeypatch.setattr(warc, "_arrow_can_open", lambda _: way != "through Spark")
    options = {"split_bytes": 5000} if way == "split" else {}
    result_rows = (
        read_archives(spark, str(tmp_path), strict=False, **options)
        .orderBy("offset")
        .collect()
    )
    valid_rows = [row for row in result_rows if row.error is None]
    assert sorted(bytes(row.payload) for row in valid_rows) == sorted(
        [*payloads, b"no dictionary"]
    )
    assert {row.url for row in valid_rows} == {"http://a.test/"}
    checksum_error, length_error, truncation_error = (
        row.error for row in result_rows if row.error
    )
    assert (
        "checksum" in checksum_error
        and "length" in length_error
        and "ends inside" in truncation_error
    )


def test_strict_read_raises_on_corrupt_archive(spark, tmp_path):
    (tmp_path / "a.warc.zst").write_bytes(b"not an archive")
    with pytest.raises(
        PySparkException, match="a.warc.zst, byte 0: no Zstandard frame"
    ):
        read_archives(spark, str(tmp_path)).count()


@pytest.mark.parametrize(
    ("sound", "damaged", "complaint"),
    [
        (b"WARC/1.0", b"WARC/9.0", "version"),
        (b"WARC-Record-ID", b"Other", "missing header warc-record-id"),
        (b"WARC-Target-URI", b"Other", "missing header warc-target-uri"),
        (b"WARC-Block-Digest", b"Content-Length", "repeated header"),
        (b"warc-type:", b"warc type", "malformed header"),
        (b"2024-01-02T", b"2 January ", "date"),
        (b"Length: 5", b"Length: 6", "length"),
        (b"Length: 5", b"Length: five", "length"),
        (b"hello\r\n\r\n", b"hello", "blank line"),
        (b"hello", b"jello", "sha1 digest"),
    ],
)
def test_headers_and_lengths_are_validated(sound, damaged, complaint):
    assert warc_format.parse_record(record(b"hello"))[2] == b"hello"
    with pytest.raises(warc_format.CorruptArchiveError, match=complaint):
        warc_format.parse_record(record(b"hello").replace(sound, damaged))


def test_rejects_decompression_bomb():
    decompressor = warc_format.read_dictionary(io.BytesIO())
    with pytest.raises(warc_format.CorruptArchiveError, match="more than 1000 bytes"):
        warc_format.decompress(decompressor, zstandard.compress(bytes(10**7)), 1000)
