"""Tests for stopping, resuming and rerunning scheduled jobs, and for launching them from the CLI."""

from dataclasses import replace
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from peershelf.cli import main
from peershelf.config import DEFAULT_RULES, Rules, Schedule
from peershelf.periods import next_period, period_end
from peershelf.plans.flow import Outputs, Peers
from peershelf.plans.runs import half_month, queries
from peershelf.plans.runs.backfill import Backfill
from peershelf.plans.runs.half_month import HalfMonthRun
from peershelf.plans.training.queries import scoring_set
from peershelf.plans.training.tables import write_peer_list
from peershelf.sources.schemas import SchemaError
from peershelf.sources.table import Table
from tests.compare import assert_same_rows, get_physical_plan, values
from tests.made_up import (
    APRIL_1,
    APRIL_16,
    SMALL_CHAIN_TABLES,
    make_pos_line,
    write_warehouse,
)


def snapshot_files(directory) -> set:
    return {
        (path, path.stat().st_mtime_ns)
        for path in directory.rglob("*")
        if path.is_file()
    }


def test_run_resumes_after_stop_and_after_failure(
    spark, tiny_dir, tiny_sql, tmp_path, monkeypatch
):
    def fail_write(*args):
        raise OSError("lost in the middle of a stage")

    output_dir = str(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(half_month, "write_scores", fail_write)
        queries.half_month_run_with_restart(spark, tiny_dir, output_dir=output_dir)
    assert HalfMonthRun(spark, tiny_dir, output_dir).finished == [
        "mart",
        "preparation",
        "training",
        "scoring",
    ]
    training_files = snapshot_files(tmp_path / "training_set")

    assert_same_rows(
        queries.half_month_run(spark, tiny_dir, output_dir=output_dir),
        tiny_sql.table("half_month_run"),
    )
    assert snapshot_files(tmp_path / "training_set") == training_files
    for table, period in {
        "training_set": APRIL_1,
        "scoring_set": APRIL_16,
        "recommendation_list": None,
    }.items():
        assert_same_rows(
            Outputs(spark, output_dir).read(table).drop("period_start", "run"),
            tiny_sql.table(table, period),
        )
    counts = Outputs(spark, output_dir).read("peer_counts").drop("period_start")
    assert_same_rows(
        counts, tiny_sql.frame("peer_list", APRIL_16)[counts.columns].drop_duplicates()
    )

    all_files = snapshot_files(tmp_path)
    assert_same_rows(
        queries.half_month_run(spark, tiny_dir, output_dir=output_dir),
        tiny_sql.table("half_month_run"),
    )
    assert snapshot_files(tmp_path) == all_files
    assert (
        HalfMonthRun(
            spark, tiny_dir, output_dir, rules=replace(DEFAULT_RULES, min_peers=2)
        ).finished
        == []
    )


def test_invalid_input_schema_fails_before_any_write(spark, tmp_path):
    warehouse_dir = write_warehouse(tmp_path)
    pq.write_table(pa.table({"item_id": ["milk"]}), tmp_path / "item_detail.parquet")
    with pytest.raises(SchemaError, match="item_detail.price"):
        queries.half_month_run(spark, warehouse_dir, output_dir=str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_run_completes_with_too_few_stores_for_peers(spark, tmp_path):
    warehouse_dir = write_warehouse(
        tmp_path,
        pos_lines=[make_pos_line()],
        pos_headers=[make_pos_line()],
        **SMALL_CHAIN_TABLES
    )
    summary = queries.half_month_run(spark, warehouse_dir)
    assert values(summary, *summary.columns) == [
        ("A1", "39", 1, None, None, 0, 0, 0, 0, 0)
    ]


def test_backfill_skips_completed_periods_and_reprocesses_only_requested_ones(
    spark, tiny_dir, tiny_sql, tmp_path
):
    report = queries.period_backfill_with_restart(
        spark, tiny_dir, output_dir=str(tmp_path)
    )
    assert_same_rows(report, tiny_sql.table("period_backfill"))

    backfill = Backfill(spark, tiny_dir, str(tmp_path))
    assert backfill.pending() == []
    files_before = {
        period: backfill.outputs.read("peer_list", period).inputFiles()
        for period in (APRIL_1, APRIL_16)
    }
    queries.period_backfill(spark, tiny_dir, redo=[APRIL_16], output_dir=str(tmp_path))
    assert (
        backfill.outputs.read("peer_list", APRIL_1).inputFiles()
        == files_before[APRIL_1]
    )
    assert (
        backfill.outputs.read("peer_list", APRIL_16).inputFiles()
        != files_before[APRIL_16]
    )
    expected = tiny_sql.table("peer_list")
    assert_same_rows(
        backfill.outputs.read("peer_list").select(expected.column_names), expected
    )


def test_peer_list_partition_count_scales_with_pair_count(
    spark, tiny_dir, tiny_sql, tmp_path
):
    store_counts = (
        tiny_sql.frame("store_item_tfidf", APRIL_1)
        .groupby(["store_type", "line_id"])
        .store_id.nunique()
    )
    n_tasks = 2 * spark.sparkContext.defaultParallelism
    session = spark.newSession()
    session.conf.set(
        "spark.peershelf.listedPairs", int((store_counts**2).sum()) // n_tasks
    )
    peers = Peers.open(session, tiny_dir, [APRIL_1])
    assert peers.list_of(APRIL_1).rdd.getNumPartitions() >= n_tasks
    written = write_peer_list(peers, Outputs(session, str(tmp_path)))
    assert_same_rows(written.drop("period_start"), tiny_sql.table("peer_list", APRIL_1))
    assert session.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_peer_counts_are_derived_directly_from_stored_predictions(
    spark, tiny_dir, tmp_path, monkeypatch
):
    def spy_write(table, df, path):
        plans[table.path.rpartition("/")[2]] = get_physical_plan(df)
        original_write(table, df, path)

    plans = {}
    original_write = Table._write
    outputs = Outputs(spark, str(tmp_path))
    monkeypatch.setattr(Table, "_write", spy_write)
    scoring_set(spark, tiny_dir, output_dir=outputs.folder)

    assert (
        "Join" not in plans["peer_counts"]
        and "Exchange" not in plans["peer_carry_counts"]
    )
    counts = outputs.read("peer_carry_counts")
    assert counts.count() > 0
    assert_same_rows(counts, outputs.read("item_predictions").select(counts.columns))


def test_periods_follow_calendar_boundaries():
    assert period_end(date(2024, 2, 16)) == date(2024, 2, 29)
    assert next_period(date(2021, 12, 16)) == date(2022, 1, 1)
    assert next_period(APRIL_1) == APRIL_16


@pytest.mark.parametrize(
    ("kind", "changes"),
    [
        (Schedule, {"train_period": date(2021, 4, 2)}),
        (Schedule, {"train_period": datetime(2021, 4, 1)}),
        (Schedule, {"train_period": APRIL_16}),
        (Schedule, {"stock_to": APRIL_1}),
        (Rules, {"lowest_threshold": 99}),
        (Rules, {"cosine": "euclid"}),
        (Rules, {"min_peers": 0}),
    ],
)
def test_invalid_parameters_are_rejected(kind, changes):
    with pytest.raises(ValueError):
        kind(**changes)


def test_cli_passes_options_to_job(spark, tmp_path):
    lines = [make_pos_line(), make_pos_line(oper_date=APRIL_16, qty=3.0)]
    warehouse_dir = write_warehouse(
        tmp_path, pos_lines=lines, pos_headers=lines, **SMALL_CHAIN_TABLES
    )
    main(
        [
            "item_daily",
            warehouse_dir,
            "--periods",
            "2021-04-16",
            "--keep-untestable",
            "--parquet",
            str(tmp_path / "result"),
        ]
    )
    assert values(
        spark.read.parquet(str(tmp_path / "result")), "period_start", "qty"
    ) == [(APRIL_16, 3.0)]


def test_cli_reports_invalid_options(capsys):
    with pytest.raises(SystemExit):
        main(["half_month_run", "anywhere", "--score-period", "2021-04-17"])
    assert "1st or 16th" in capsys.readouterr().err
