"""Tests that streaming matches batch results regardless of arrival order, batching or crashes."""

import random
import re
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from fundlens.crosscheck import render_statement
from fundlens.schema import FEED_SCHEMA
from fundlens.sources.store import Store
from fundlens.sources.tables import read_table
from fundlens.streaming import queries
from fundlens.streaming.deals import CleanDealsJob, UpsertDealsJob, SectorFundingJob
from fundlens.streaming.ingest import CsvIngestJob
from fundlens.streaming.job import STATE_SETTINGS, read_inbox
from fundlens.streaming.market import AmountAlertsJob, TopInvestorsJob
from fundlens.streaming.providers import (
    DeliverySessionsJob,
    HourlyQualityJob,
    TimelinessJob,
)
from fundlens.streaming.tables import KeyedTable, TotalsTable, append_batch, matching
from tests.comparison import assert_matches_sql, assert_rows
from tests.samples import SCHEMAS, message, read_rows, make_stored_deals, table

JOBS = {
    "stream_csv_ingest": CsvIngestJob,
    "stream_clean_deals": CleanDealsJob,
    "stream_upsert_deals": UpsertDealsJob,
    "stream_sector_funding": SectorFundingJob,
    "stream_quality_windows": HourlyQualityJob,
    "stream_top_investors": TopInvestorsJob,
    "stream_late_messages": TimelinessJob,
    "stream_delivery_sessions": DeliverySessionsJob,
    "stream_amount_alerts": AmountAlertsJob,
}


def create_job(job_class, spark, output_dir, data_dir):
    if job_class is CsvIngestJob:
        return job_class(
            spark, output_dir, lambda: read_table(spark, data_dir, "deal_files")
        )
    if job_class in (SectorFundingJob, AmountAlertsJob):
        return job_class(spark, output_dir, read_table(spark, data_dir, "companies"))
    return job_class(spark, output_dir)


def ingest_rows(job, rows, schema=FEED_SCHEMA):
    inbox = f"{job.output}/inbox"
    table(job.spark, schema, rows).coalesce(1).write.mode("append").parquet(inbox)
    job.catch_up(
        read_inbox(job.spark, inbox, schema, files_per_batch=1), state_partitions=2
    )


def remove_last_commit(output_dir: Path):
    """Delete the latest checkpoint commit to simulate a crash between batch write and commit."""
    commits_dir = output_dir / "_checkpoint" / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda file: int(file.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_after_out_of_order_input_and_crash(
    spark, awkward_dir, tmp_path, name
):
    source_table = "deal_lines" if JOBS[name] is CsvIngestJob else "deal_feed"
    rows = read_rows(awkward_dir, source_table)
    random.Random(name).shuffle(rows)
    for batch_index in range(3):
        job = create_job(JOBS[name], spark, str(tmp_path), awkward_dir)
        ingest_rows(job, rows[batch_index::3], SCHEMAS[source_table])
        if batch_index == 1:
            remove_last_commit(tmp_path)
    assert_matches_sql(job.result(), render_statement(name), awkward_dir)


@pytest.mark.parametrize(
    "kind",
    [
        CleanDealsJob,
        HourlyQualityJob,
        TopInvestorsJob,
        TimelinessJob,
        DeliverySessionsJob,
        AmountAlertsJob,
    ],
)
def test_duplicates_are_partially_aggregated_before_single_shuffle(
    spark, awkward_dir, tmp_path, capsys, kind
):
    job = create_job(kind, spark, str(tmp_path), awkward_dir)
    with job.store.update() as version:
        job.open(version)
    job.updates(read_inbox(spark, str(tmp_path), FEED_SCHEMA)).explain()
    _, pre_shuffle_plan = capsys.readouterr().out.split("Exchange hashpartitioning")
    assert "partial_min" in pre_shuffle_plan


@pytest.mark.parametrize(
    "kind", [CleanDealsJob, HourlyQualityJob, TimelinessJob, DeliverySessionsJob]
)
def test_state_is_updated_once_per_batch(spark, tmp_path, kind):
    job = kind(spark, str(tmp_path))
    inbox = str(tmp_path / "inbox")
    for i in (1, 2):
        batch_df = table(spark, FEED_SCHEMA, [message(i, i, city=str(i))])
        batch_df.coalesce(1).write.mode("append").parquet(inbox)
    stream_df = read_inbox(spark, inbox, FEED_SCHEMA, files_per_batch=1)
    query = job.start(stream_df, state_partitions=2, availableNow=True)
    query.awaitTermination()
    first_count, second_count = (
        batch.stateOperators[0].numRowsUpdated for batch in query.recentProgress
    )
    assert first_count == second_count <= 2


def test_partially_failed_batch_is_applied_exactly_once(spark, tmp_path, monkeypatch):
    def raise_disk_full(*_):
        raise OSError("disk full")

    job = SectorFundingJob(spark, str(tmp_path), make_stored_deals(spark, {}))
    ingest_rows(job, [message(1, 2)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr("fundlens.streaming.deals.sector_summary", raise_disk_full)
        ingest_rows(job, [message(2, 1, "amend", sector="Toys")])
    assert_rows(job.result(), [("Retail", 2, 2000.0, 1000.0)])
    ingest_rows(job, [])
    assert_rows(
        job.result(), [("Retail", 1, 1000.0, 1000.0), ("Toys", 1, 1000.0, 1000.0)]
    )


def test_withdrawing_extreme_amount_restores_totals(spark, tmp_path):
    job = SectorFundingJob(
        spark, str(tmp_path), make_stored_deals(spark, {"funding_amount": 10.01})
    )
    ingest_rows(
        job, [message(1, 2, funding_amount="1e300"), message(2, 3, sector="Toys")]
    )
    ingest_rows(job, [message(3, 2, "withdraw", 1), message(4, 3, "withdraw", 1)])
    assert_rows(job.result(), [("Retail", 1, 10.01, 10.01)])


def test_totals_stay_consistent_after_snapshot_reload(spark, tmp_path):
    ingest_rows(
        SectorFundingJob(spark, str(tmp_path), make_stored_deals(spark, {})),
        [message(1, 2)],
    )
    job = SectorFundingJob(
        spark, str(tmp_path), make_stored_deals(spark, {"funding_amount": 5.0})
    )
    ingest_rows(job, [message(2, 1, "withdraw")])
    assert_rows(job.result(), [("Retail", 1, 1000.0, 1000.0)])


def test_late_message_merges_two_sessions(spark, tmp_path):
    job = DeliverySessionsJob(spark, str(tmp_path))
    ingest_rows(
        job,
        [message(1, 1), message(2, 1, "withdraw", 60), message(3, 1, minute=90.001)],
    )
    assert job.result().count() == 3
    ingest_rows(
        job, [message(4, 1, minute=30), message(5, 1, minute=-30), message(1, 1)]
    )
    assert_rows(job.result().select("messages", "withdrawals"), [(4, 1), (1, 0)])


@pytest.mark.parametrize(
    ("kind", "label", "expected"),
    [
        (CleanDealsJob, "reason", [(2, "null_amount")]),
        (UpsertDealsJob, "reason", [(2, "null_amount"), (3, "no_sent_at")]),
        (TimelinessJob, "timing", [(3, "untimed")]),
    ],
)
def test_side_outputs_deduplicate_messages(spark, tmp_path, kind, label, expected):
    messages = [
        message(1, 1),
        message(2, 2, funding_amount="?"),
        message(3, 3) | {"sent_at": None},
    ]
    job = kind(spark, str(tmp_path))
    ingest_rows(job, messages * 2)
    ingest_rows(job, messages)
    assert_rows(job.set_aside().select("message_id", label), expected)


def test_starting_job_preserves_session_config(spark, tmp_path):
    config_keys = [*STATE_SETTINGS, "spark.sql.shuffle.partitions"]
    original_values = [spark.conf.get(key, None) for key in config_keys]
    ingest_rows(TopInvestorsJob(spark, str(tmp_path)), [message(1, 1)])
    assert [spark.conf.get(key, None) for key in config_keys] == original_values
    assert not spark.streams.active


def test_keyed_table_compaction_preserves_data(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    counts_table = KeyedTable("counts", ["key"], compact_after=2)
    expected = {}
    for count, key in enumerate(["a", None, "a", "b", None, "a"]):
        with store.update() as version:
            counts_table.upsert(
                version, table(spark, "key string, count int", [(key, count)])
            )
        expected[key] = count
        assert dict(counts_table.read(store.current()).collect()) == expected
        assert len(store.current().folders("counts")) <= 2


def test_totals_table_compaction_preserves_data(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    totals_table = TotalsTable("totals", ["key"], maxima=["peak"], compact_after=2)
    for row in [("a", 1, 5), (None, 2, None), ("a", 3, 4), (None, 4, 1), ("a", 5, 2)]:
        with store.update() as version:
            totals_table.add(
                version, table(spark, "key string, count bigint, peak int", [row])
            )
        assert len(store.current().folders("totals")) <= 2
    assert_rows(totals_table.read(store.current()), [("a", 9, 5), (None, 6, 1)])


def test_compaction_limits_folder_count_without_rewriting_old_folders(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    folder_history = []
    for i in range(12):
        with store.update() as version:
            append_batch(version, "log", spark.range(i, i + 1, 1, 1), compact_after=3)
        folder_history.append(store.current().folders("log"))
    assert list(map(len, folder_history)) == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2, 3, 2]
    assert folder_history[11][0] == folder_history[8][0]
    assert_rows(store.read("log"), [(i,) for i in range(12)])


def test_small_batch_lookups_use_predicate_pushdown(spark, tmp_path, capsys):
    store = Store(spark, str(tmp_path))
    hours_table = KeyedTable("hours", ["hour"])
    df = spark.range(2000).selectExpr("id", "timestamp_seconds(id * 3600) AS hour")
    with store.update() as version:
        hours_table.upsert(version, df)
        by_time_df = hours_table.with_stored(
            version, df.filter("id = 7"), ["hour"], ("hour", "hour")
        )
    by_id_df = hours_table.read(store.current(), matching(spark.range(7, 8)))
    for lookup_df, count, pushed_filter in (
        (by_time_df, 2, "GreaterThanOrEqual"),
        (by_id_df, 1, "EqualTo"),
    ):
        lookup_df.explain("formatted")
        assert re.search(f"PushedFilters: .*{pushed_filter}", capsys.readouterr().out)
        assert lookup_df.count() == count
    assert (
        hours_table.read(store.current(), matching(spark.range(1500))).count() == 1500
    )


def test_backfill_is_idempotent_after_failure_and_success(
    spark, awkward_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertDealsJob, "apply", lambda *_: 1 / 0)
        queries.stream_upsert_deals(spark, awkward_dir, str(tmp_path))
    for _ in range(2):
        result_df = queries.stream_upsert_deals(spark, awkward_dir, str(tmp_path))
        assert_matches_sql(
            result_df, render_statement("stream_upsert_deals"), awkward_dir
        )
