"""Streaming jobs produce the same tables regardless of batching, duplicates, late data or replays."""

from datetime import date, datetime
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from peershelf.plans.flow import Chain, Outputs, SalesPipeline
from peershelf.sources.table import Table
from peershelf.streaming import jobs, merge
from peershelf.streaming.merge import BatchWriter, read_landing_stream
from tests.compare import values
from tests.made_up import (
    APRIL_1,
    APRIL_16,
    SMALL_CHAIN_TABLES,
    make_arrow_table,
    make_pos_line,
    write_warehouse,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that writes one landing file per list of rows and streams one file per micro-batch."""
    landing_dir = tmp_path / "landing"
    file_ids = count()
    landing_dir.mkdir()

    def write_and_stream(table: str, *batches: list[dict]):
        for rows in batches:
            pq.write_table(
                make_arrow_table(table, rows), landing_dir / f"{next(file_ids)}.parquet"
            )
        return read_landing_stream(spark, str(landing_dir), table, files_per_batch=1)

    return write_and_stream


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs(spark, str(tmp_path / "out"))


@pytest.fixture
def chain(spark, tmp_path):
    history = [
        make_pos_line(sale_seq=seq, qty=qty) for seq, qty in enumerate([1.0, 2.0, 3.0])
    ]
    return Chain(
        spark,
        write_warehouse(tmp_path / "static", pos_lines=history, **SMALL_CHAIN_TABLES),
    )


def get_table_files(outputs: Outputs, table: str, **partition_filter) -> set[str]:
    return set(outputs.table(table).read(partition_filter).inputFiles())


def crash_after_first_commit(monkeypatch, start_query) -> None:
    """Fail a stream after its first table commit, before Spark commits the batch to the checkpoint."""
    original_replace = Table.replace

    def commit_then_fail(*args):
        original_replace(*args)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Table, "replace", commit_then_fail)
        start_query().awaitTermination()


def test_sales_mart_aggregates_receipt_exactly_once_across_batches_and_replay(
    deliver, chain, outputs, monkeypatch
):
    lines_df = deliver(
        "pos_lines", [make_pos_line(), make_pos_line(oper_date=APRIL_16)]
    )
    crash_after_first_commit(
        monkeypatch, lambda: jobs.start_sales_mart_stream(lines_df, chain, outputs)
    )
    files_before = get_table_files(outputs, "live_sales_mart", oper_date=[APRIL_16])

    lines_df = deliver("pos_lines", [make_pos_line()], [make_pos_line(cancelled="Y")])
    jobs.start_sales_mart_stream(lines_df, chain, outputs).awaitTermination()
    assert values(outputs.read("live_sales_mart"), "period_start", "qty", "amt") == [
        (APRIL_1, 2, 180),
        (APRIL_16, 1, 90),
    ]
    assert (
        get_table_files(outputs, "live_sales_mart", oper_date=[APRIL_16])
        == files_before
    )


def test_headers_are_deduplicated_despite_crash_between_table_commits(
    deliver, outputs, monkeypatch
):
    first_batch = [
        make_pos_line(),
        make_pos_line(),
        make_pos_line(pos_no=" "),
        make_pos_line(store_id=""),
    ]
    headers_df = deliver("pos_headers", first_batch)
    crash_after_first_commit(
        monkeypatch, lambda: jobs.start_sale_days_stream(headers_df, outputs)
    )

    headers_df = deliver(
        "pos_headers", [*first_batch, make_pos_line(oper_date=date(2021, 4, 9))]
    )
    jobs.start_sale_days_stream(headers_df, outputs).awaitTermination()
    assert values(
        outputs.read("live_sale_days"), "sale_days", "n_receipts", "last_date"
    ) == [(2, 3, date(2021, 4, 9))]


def test_new_store_updates_idf_of_items_it_does_not_sell(
    deliver, chain, outputs, monkeypatch
):
    initial_df = deliver("pos_lines", [make_pos_line()])
    crash_after_first_commit(
        monkeypatch, lambda: jobs.start_item_idf_stream(initial_df, chain, outputs)
    )
    new_rows = [
        make_pos_line(store_id="V2", item_id="cream"),
        make_pos_line(store_id="V2", qty=-1.0),
        make_pos_line(),
    ]
    jobs.start_item_idf_stream(
        deliver("pos_lines", new_rows), chain, outputs
    ).awaitTermination()
    assert values(outputs.read("live_item_idf"), "item_id", "n_stores", "n_total") == [
        ("cream", 1, 2),
        ("milk", 1, 2),
    ]


def test_late_idf_batch_updates_state_only_for_its_own_keys(
    spark, deliver, outputs, tmp_path
):
    stores = [f"V{number}" for number in range(500)]
    store_types = [
        {"store_type": "A1", "store_id": store, "line_id": "39"} for store in stores
    ]
    chain = Chain(
        spark,
        write_warehouse(
            tmp_path / "static", **SMALL_CHAIN_TABLES | {"store_types": store_types}
        ),
    )
    sales = [
        make_pos_line(store_id=store, oper_date=day)
        for store in stores
        for day in (APRIL_1, date(2022, 4, 1))
    ]
    jobs.start_item_idf_stream(
        deliver("pos_lines", sales), chain, outputs
    ).awaitTermination()

    restarted_query = jobs.start_item_idf_stream(
        deliver("pos_lines", [make_pos_line(), make_pos_line(item_id="cream")]),
        chain,
        outputs,
    )
    restarted_query.awaitTermination()
    state_metrics = [
        (op.numRowsTotal, op.numRowsUpdated)
        for op in restarted_query.lastProgress.stateOperators
    ]
    assert sorted(state_metrics) == [(1001, 1), (2001, 1)]
    assert [path.name for path in Path(outputs.folder).glob("[!_]*")] == [
        "live_item_idf"
    ]
    idf_counts = values(
        outputs.read("live_item_idf", APRIL_1), "item_id", "n_stores", "n_total"
    )
    assert idf_counts == [("cream", 1, 500), ("milk", 500, 500)]


def test_outlier_detection_uses_previous_half_month_as_baseline(
    spark, deliver, chain, tmp_path
):
    baseline_df = jobs.usual_quantities(SalesPipeline(chain))
    path = str(tmp_path / "unusual")
    batch = [make_pos_line(oper_date=APRIL_16, qty=qty) for qty in (4.0, 5.0, None)] + [
        make_pos_line(qty=99.0)
    ]
    for _ in range(2):
        jobs.start_outlier_stream(
            deliver("pos_lines", batch), chain, baseline_df, path
        ).awaitTermination()
    assert (
        values(spark.read.parquet(path), "qty", "qty_mean", "qty_sd")
        == [(5.0, 2.0, 1.0)] * 2
    )


def test_outlier_stream_shuffles_lines_once_without_receipt_id(
    spark, deliver, chain, tmp_path, capsys
):
    baseline_df = jobs.usual_quantities(SalesPipeline(chain))
    path = str(tmp_path / "unusual")
    former_type_baseline_df = baseline_df.replace("A1", "B1", "store_type")
    lines_df = deliver("pos_lines", [make_pos_line(oper_date=APRIL_16, qty=5.0)])
    query = jobs.start_outlier_stream(
        lines_df, chain, baseline_df.union(former_type_baseline_df), path
    )
    query.awaitTermination()
    query.explain()

    plan_nodes = capsys.readouterr().out.partition("== Initial Plan ==")[0].splitlines()
    first_join_index = next(i for i, node in enumerate(plan_nodes) if "Join" in node)
    assert not any("receipt_id" in node for node in plan_nodes[first_join_index:])
    assert (
        sum(
            "Join" in node and "Inner" in node and "store_id" in node
            for node in plan_nodes
        )
        == 1
    )
    assert values(spark.read.parquet(path), "store_type", "receipt_id") == [
        ("A1", "V120210416011")
    ]


def test_sell_through_is_computed_from_running_totals(deliver, outputs):
    stock_key = {"store_code": " 1", "item_id": "milk", "stock_date": date(2021, 5, 20)}
    high_sell_through_df = deliver(
        "stock_days", [{**stock_key, "buy_qty": 1.0, "sold_qty": 2.0}]
    )
    jobs.start_sell_through_stream(high_sell_through_df, outputs).awaitTermination()
    assert values(jobs.read_current_sell_through(outputs), "store_id", "spared") == [
        ("V1", True)
    ]
    jobs.start_sell_through_stream(
        deliver("stock_days", [{**stock_key, "buy_qty": 3.0}]), outputs
    ).awaitTermination()
    assert values(
        jobs.read_current_sell_through(outputs), "sell_through", "spared"
    ) == [(0.5, False)]


@pytest.mark.parametrize(
    "state", ["live_sales_mart", "seen_receipts", "live_stock_totals"]
)
def test_single_day_batch_does_not_rewrite_existing_state_files(
    spark, deliver, chain, outputs, state
):
    source, start_query = {
        "live_sales_mart": (
            "pos_lines",
            lambda df: jobs.start_sales_mart_stream(df, chain, outputs),
        ),
        "seen_receipts": (
            "pos_headers",
            lambda df: jobs.start_sale_days_stream(df, outputs),
        ),
        "live_stock_totals": (
            "stock_days",
            lambda df: jobs.start_sell_through_stream(df, outputs),
        ),
    }[state]

    def make_row(day_offset: int, seq: int, item_id: str) -> dict:
        stock_fields = {
            "store_code": str(seq),
            "stock_date": date(2021, 5, 16 + day_offset),
            "buy_qty": 1.0,
        }
        return make_pos_line(
            oper_date=date(2021, 4, 1 + day_offset),
            sale_seq=seq,
            item_id=item_id,
            **stock_fields,
        )

    start_query(
        deliver(
            source,
            [make_row(day, seq, "milk") for day in range(12) for seq in range(500)],
        )
    ).awaitTermination()
    files_before = get_table_files(outputs, state)
    start_query(deliver(source, [make_row(12, 1, "cream")])).awaitTermination()
    files_after = get_table_files(outputs, state)
    assert (
        files_before < files_after
        and spark.read.parquet(*(files_after - files_before)).count() == 1
    )


def test_appended_totals_are_compacted_periodically(deliver, outputs, monkeypatch):
    monkeypatch.setattr(merge, "COMPACT_EVERY", 2)
    row = {
        "store_code": "1",
        "item_id": "milk",
        "stock_date": date(2021, 5, 20),
        "buy_qty": 1.0,
    }
    jobs.start_sell_through_stream(
        deliver("stock_days", [row], [row], [row]), outputs
    ).awaitTermination()
    assert values(outputs.read("live_stock_totals"), "buy_qty") == [1.0, 2.0]
    assert values(jobs.read_current_sell_through(outputs), "buy_qty", "sold_qty") == [
        (3.0, None)
    ]


def test_older_price_does_not_overwrite_newer_price(deliver, outputs):
    for price, inserted_at in [
        (5.0, datetime(2021, 3, 1)),
        (9.0, datetime(2021, 1, 1)),
        (7.0, None),
    ]:
        updates_df = deliver(
            "item_detail",
            [{"item_id": "milk", "price": price, "inserted_at": inserted_at}],
        )
        jobs.start_price_stream(updates_df, outputs).awaitTermination()
    assert values(outputs.read("live_prices"), "region_id", "price") == [(None, 5.0)]


def test_batch_writer_raises_when_table_is_ahead_of_checkpoint(spark, tmp_path):
    table = Table(spark, tmp_path)
    BatchWriter(3).append(table, spark.range(1))
    with pytest.raises(RuntimeError, match="ahead"):
        BatchWriter(0).append(table, spark.range(1))
