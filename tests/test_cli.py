"""Tests for the CLI, using synthetic companies and messages."""

import re
from pathlib import Path

from fundlens import cli
from fundlens.catalogue import all_queries
from fundlens.schema import FEED_SCHEMA
from fundlens.sources.store import Store
from tests.comparison import assert_rows
from tests.samples import message, make_stored_deals, table


def test_batch_job_processes_generated_data(spark, tmp_path, capsys):
    export_dir = str(tmp_path / "export")
    warehouse_dir = str(tmp_path / "warehouse")
    roster_path = tmp_path / "roster.csv"
    roster_path.write_text(
        "company_name,sector\n" + "".join(f"Firm {n},Retail\n" for n in range(50))
    )
    assert cli.main(["generate", str(roster_path), export_dir]) == 0
    assert cli.main(["run", export_dir, warehouse_dir, "--no-line-breaks"]) == 0
    assert "PASS" in capsys.readouterr().out
    assert (
        cli.main(["sql", warehouse_dir, "SELECT DISTINCT country FROM companies"]) == 0
    )
    assert "India" in capsys.readouterr().out
    assert cli.main(["sql", warehouse_dir, "SELECT sector FROM sector_funding"]) == 0
    assert "Retail" in capsys.readouterr().out
    assert cli.main(["run", str(tmp_path / "absent"), warehouse_dir]) == 1


def test_queries_can_be_listed_and_saved(spark, small_dir, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "city_hotspots" in capsys.readouterr().out
    assert (
        cli.main(["query", "city_hotspots", small_dir, "--save", str(tmp_path / "out")])
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 10


def test_output_option_requires_query_that_writes_tables(spark, small_dir, tmp_path):
    assert (
        cli.main(["query", "extract_csv_files", small_dir, "--output", str(tmp_path)])
        == 0
    )
    assert Store(spark, str(tmp_path)).read("rejected_lines").count() > 0
    assert (
        cli.main(["query", "city_hotspots", small_dir, "--output", str(tmp_path)]) == 1
    )


def test_stream_resumes_across_invocations(spark, tmp_path):
    input_dir, output_dir, table_dir = (
        str(tmp_path / name) for name in ("inbox", "output", "stored")
    )
    make_stored_deals(spark, {}).write.parquet(table_dir)
    assert cli.main(["stream", "sector-funding", input_dir, output_dir]) == 1
    for feed_message in (message(1, 2, sector="Toys"), message(2, 1, "withdraw")):
        table(spark, FEED_SCHEMA, [feed_message]).write.mode("append").parquet(
            input_dir
        )
        assert (
            cli.main(
                [
                    "stream",
                    "sector-funding",
                    input_dir,
                    output_dir,
                    "--table",
                    table_dir,
                ]
            )
            == 0
        )
    assert_rows(
        Store(spark, output_dir).read("sector_funding"), [("Toys", 1, 1000.0, 1000.0)]
    )


def test_tidy_compacts_table_and_lists_old_folders_without_deleting(
    spark, tmp_path, capsys
):
    store = Store(spark, str(tmp_path))
    for number in range(3):
        with store.update() as version:
            version.append("numbers", spark.range(number, number + 1))
    old_folders = store.current().folders("numbers")
    assert cli.main(["tidy", store.path, "--compact", "numbers"]) == 0
    assert capsys.readouterr().out.split() == sorted(old_folders)
    assert all(Path(folder).exists() for folder in old_folders)
    assert len(store.current().folders("numbers")) == 1
    assert_rows(store.read("numbers"), [(0,), (1,), (2,)])
