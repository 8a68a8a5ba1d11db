"""Tests for CSV I/O, deliveries, the store and scratch storage. Malformed inputs are synthetic."""

import csv
import gzip
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fundlens.schema import DELIVERED_LINE_SCHEMA
from fundlens.session import temporary_settings
from fundlens.sources.csv import read_csv, write_csv
from fundlens.sources.deliveries import extract_deliveries, find_duplicate_files
from fundlens.sources.scratch import materialise, release, shared_folder
from fundlens.sources.store import Store
from fundlens.sources.tables import read_table, spread
from tests.comparison import assert_rows
from tests.samples import SCHEMAS, table


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def test_csv_round_trip_preserves_values(spark, tmp_path):
    values = [
        " padded\t",
        'x "q", y',
        '"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "\\",
        '\\"',
        "#1",
        "₹ア",
    ]
    rows = [(value, value) for value in [*values, "NA", " ", "long " * 5000]] + [
        (None, None)
    ]
    write_csv(table(spark, "a string, b string", rows).coalesce(2), str(tmp_path))
    assert_rows(read_csv(spark, str(tmp_path)), rows)


def test_write_csv_overwrites_previous_export_with_header_in_each_file(spark, tmp_path):
    write_csv(spark.range(100, 200), str(tmp_path))
    output_dir = write_csv(spark.range(6, numPartitions=3), str(tmp_path))
    assert_rows(read_csv(spark, str(tmp_path)), [(str(i),) for i in range(6)])
    assert [file.read_text()[:3] for file in Path(output_dir).glob("*.csv")] == [
        "id\n"
    ] * 3
    assert spark.read.csv(str(tmp_path / "csv"), header=True).count() == 6
    assert read_csv(spark, str(tmp_path)).count() == 6


@pytest.mark.parametrize("line_breaks", [True, False])
def test_read_csv_parses_spreadsheet_export(spark, tmp_path, line_breaks):
    source_path = tmp_path / "deals.csv"
    source_path.write_text(
        'name,sum.total\r\n"a, b",007\r\n\r\nshort\r\n', encoding="utf-8-sig"
    )
    df = read_csv(spark, str(source_path), line_breaks=line_breaks)
    assert df.columns == ["name", "sum.total"]
    assert_rows(df, [("a, b", "007"), ("short", None)])


@pytest.mark.parametrize("line_breaks", [True, False])
def test_read_csv_rejects_extra_fields(spark, tmp_path, line_breaks):
    (tmp_path / "deals.csv").write_text("name,amount\nok,1\nunquoted,$1,000\n")
    with pytest.raises(PySparkException, match="More fields than the header"):
        read_csv(spark, str(tmp_path), line_breaks=line_breaks).collect()


@pytest.fixture
def tiny_blocks(spark):
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        yield


@pytest.fixture(params=[10**6, 0], ids=["whole files", "in blocks"])
def read_either_way(request, spark, tmp_path, tiny_blocks):
    return lambda: read_csv(
        spark, str(tmp_path), split_above=request.param, most_lines=300
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_read_csv_parses_multiline_fields(tmp_path, read_either_way, line_end):
    values = [
        "plain",
        " pad ",
        "a\nb",
        'q"\n"q',
        "a\r\nb",
        "\n\n",
        '"',
        "x,y",
        "#",
        "\\",
        "₹",
        None,
    ]
    rows = [*product(values, repeat=2), ("name", "sum.total"), ("long\n" * 200, "tail")]
    for filename, file_rows in (("one.csv", rows[::2]), ("two.csv", rows[1::2])):
        with open(tmp_path / filename, "w", encoding="utf-8-sig", newline="") as file:
            writer = csv.writer(file, lineterminator=line_end)
            writer.writerows([("name", "sum.total"), *file_rows, (), ("short",)])
    df = read_either_way()
    assert df.columns == ["name", "sum.total"]
    assert_rows(df, rows + [("short", None)] * 2)


def test_read_csv_handles_literal_quotes_blank_lines_and_irregular_headers(
    tmp_path, read_either_way
):
    content = '\n \n,a,a,A\n1,5" disk,6"\n\t\n2,"x\ny",7",8\r3\n'
    (tmp_path / "plain.csv").write_text(content)
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(content.encode()))
    (tmp_path / "empty.csv").touch()
    df = read_either_way()
    assert df.columns == ["Unnamed: 0", "a", "a.1", "A.2"]
    rows = [
        ("1", '5" disk', '6"', None),
        ("2", "x\ny", '7"', "8"),
        ("3", None, None, None),
    ]
    assert_rows(df, rows * 2)


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ('a,b\n"open,1\n2,3\n4,"5"\n', "stray or unclosed quote"),
        ('a,b\n1,"open\n2,3\n', "stray or unclosed quote"),
        ('a,b\n1,"' + "\n" * 300 + '"\n', "stray or unclosed quote"),
        ('a,b\n"x\ny",2,3\n', "More fields than the header"),
        ("b,a\n1,2\n", "header differs"),
    ],
    ids=["first field", "last field", "endless field", "surplus field", "other header"],
)
def test_read_csv_rejects_input_that_would_lose_data(
    tmp_path, read_either_way, content, complaint
):
    (tmp_path / "sound.csv").write_text("a,b\n1,2\n")
    (tmp_path / "unsound.csv").write_text(content)
    with pytest.raises(PySparkException, match=complaint):
        read_either_way().count()


@pytest.mark.parametrize("split_above", [10**6, 0], ids=["whole files", "in blocks"])
def test_read_csv_can_validate_quotes_eagerly(spark, tmp_path, split_above):
    def write_and_read(content):
        (tmp_path / "deals.csv").write_text(content, encoding="utf-8-sig")
        return read_csv(
            spark, str(tmp_path), split_above=split_above, quotes_first=True
        )

    valid_csv = '"a,",b\r\n\r\n5" disk,"x\n""y"""\r\n'
    assert_rows(write_and_read(valid_csv), [('5" disk', 'x\n"y"')])
    for malformed_line in ('1,"open', '"closed" early,2\r\n'):
        with pytest.raises(PySparkException, match="stray or unclosed quote"):
            write_and_read(valid_csv + malformed_line)


def test_extract_deliveries_keeps_extra_columns_and_records_rejection_reasons(
    spark, store
):
    files_df = table(spark, SCHEMAS["deal_files"], [(1, 'city,"a, b",city'), (2, None)])
    raw_lines = ['Ilavur,"x ""y""",Nilgaon', "NA", " \t", 'a"b', "1,2,3,4"]
    lines = [(1, line_no, text) for line_no, text in enumerate(raw_lines, start=2)]
    lines = table(spark, DELIVERED_LINE_SCHEMA, [*lines, (2, 2, "a"), (3, 2, "a")])

    accepted_df = extract_deliveries(files_df, lines, store).select(
        "line_no", "city", "extra_fields"
    )
    assert_rows(
        accepted_df,
        [
            (2, "Ilavur", [("a, b", 'x "y"'), ("city", "Nilgaon")]),
            (3, None, [("a, b", None), ("city", None)]),
        ],
    )
    assert_rows(
        store.read("rejected_lines"),
        [
            (1, 5, 'a"b', "bad_quoting"),
            (1, 6, "1,2,3,4", "too_many_fields"),
            (2, 2, "a", "unreadable_header"),
            (3, 2, "a", "unknown_file"),
        ],
    )


def test_duplicate_files_must_match_on_header_and_ordered_lines(spark):
    lines_by_file = {
        1: ["a", None],
        2: ["a", None],
        3: [None, "a"],
        4: ["a"],
        5: ["a", None],
        6: [],
    }
    lines_by_file |= {7: [], 8: ["a", None]}
    files = [(file_id, "other" if file_id == 5 else None) for file_id in lines_by_file]
    lines = [
        (file_id, *line)
        for file_id, texts in lines_by_file.items()
        for line in enumerate(texts, start=2)
    ]
    tables = table(spark, SCHEMAS["deal_files"], files), table(
        spark, DELIVERED_LINE_SCHEMA, lines
    )
    assert_rows(find_duplicate_files(*tables), [(2, 1, 2), (8, 1, 2)])


def test_append_to_linked_table_does_not_modify_source(spark, store, tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("source") / "numbers"
    spark.range(2).write.parquet(str(source_dir))
    original_files = sorted(source_dir.iterdir())
    with store.update() as version:
        version.link("numbers", str(source_dir))
    with store.update() as version:
        version.append("numbers", spark.range(5, 6))
    assert_rows(store.read("numbers"), [(0,), (1,), (5,)])
    assert_rows(store.version(1).read("numbers"), [(0,), (1,)])
    assert (
        sorted(source_dir.iterdir()) == original_files and store.unused_folders() == []
    )


def test_reader_sees_commits_from_other_writers(spark, store):
    for row_count in (1, 2):
        Store(spark, store.path).replace("numbers", spark.range(row_count))
        assert store.read("numbers").count() == row_count


def test_multi_table_update_is_atomic(spark, store):
    store.replace("first", spark.range(2))
    failing_df = spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull())
    with pytest.raises(PySparkException), store.update() as version:
        version.replace("first", spark.range(5))
        assert store.read("first").count() == 2
        version.replace("second", failing_df)
    assert store.read("first").count() == 2
    with pytest.raises(FileNotFoundError):
        store.read("second")


def test_replace_preserves_reader_snapshot_and_existing_files(spark, store, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    previous_df = store.replace("numbers", spark.range(2))
    previous_folders = store.current().folders("numbers")
    store.replace("numbers", previous_df.select((F.col("id") + 10).alias("other")))
    assert_rows(previous_df, [(0,), (1,)])
    assert_rows(store.read("numbers"), [(10,), (11,)])
    assert store.unused_folders() == previous_folders
    assert (tmp_path / "notes.txt").exists()


def test_update_fails_on_concurrent_write_conflict(spark, store):
    with pytest.raises(FileExistsError), store.update() as version:
        version.replace("numbers", spark.range(1))
        store.replace("numbers", spark.range(3))
    assert store.read("numbers").count() == 3


def test_append_rejects_schema_mismatch(spark, store):
    store.replace("numbers", spark.range(1))
    with pytest.raises(ValueError, match="columns"), store.update() as version:
        version.append("numbers", spark.range(1).toDF("other"))


def test_materialise_writes_to_shared_folder(spark):
    assert all(
        shared_folder(spark) in file
        for file in materialise(spark.range(3)).inputFiles()
    )


def test_release_deletes_only_intermediate_files(spark, small_dir):
    intermediate_df = materialise(spark.range(3))
    source_df = read_table(spark, small_dir, "load_runs")
    files = [
        Path(df.inputFiles()[0].removeprefix("file://"))
        for df in (intermediate_df, source_df)
    ]
    release(intermediate_df, source_df)
    assert [file.exists() for file in files] == [False, True]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_spread_repartitions_only_sources_with_too_few_files(
    spark, large_dir, tmp_path
):
    single_file_df = read_table(spark, large_dir, "raw_deals")
    spread(single_file_df).write.parquet(str(tmp_path / "split"))
    multi_file_df = spark.read.parquet(str(tmp_path / "split"))
    assert len(multi_file_df.inputFiles()) == spark.sparkContext.defaultParallelism
    assert spread(multi_file_df) is multi_file_df
