"""Tests for building, rebuilding and upserting the sales mart."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from peershelf.plans.flow import Chain, Outputs
from peershelf.plans.mart import queries, stored
from peershelf.plans.mart.stored import StoredMart, AmbiguousBatchError
from peershelf.plans.runs.half_month import HalfMonthRun
from peershelf.sources.table import Table
from tests.compare import assert_same_rows, get_physical_plan, values
from tests.made_up import (
    APRIL_1,
    APRIL_16,
    SMALL_CHAIN_TABLES,
    add_input_file,
    corrupt_parquet_data,
    make_pos_line,
    write_warehouse,
)


def write_pos_warehouse(input_dir, lines, headers=None) -> str:
    return write_warehouse(
        input_dir,
        pos_lines=lines,
        pos_headers=lines if headers is None else headers,
        **SMALL_CHAIN_TABLES,
    )


def test_receipt_totals_skip_nulls_and_daily_rates_require_headers(spark, tmp_path):
    lines = [
        make_pos_line(),
        make_pos_line(),
        make_pos_line(vat=None),
        make_pos_line(cancelled="n"),
        make_pos_line(store_id="V2", qty=None),
    ]
    headers = [
        make_pos_line(),
        make_pos_line(),
        make_pos_line(oper_date=date(2021, 4, 15)),
        make_pos_line(oper_date=APRIL_16),
    ]
    mart_df = queries.sales_mart(spark, write_pos_warehouse(tmp_path, lines, headers))
    assert values(mart_df, "receipt_id", "sale_days", "qty", "amt", "daily_qty") == [
        ("V120210401011", 2, 3.0, 180.0, 1.5),
        ("V220210401011", None, None, None, None),
    ]


def test_colliding_receipt_ids_aggregate_into_one_row(spark, tmp_path):
    lines = [
        make_pos_line(pos_no="1", sale_seq=11),
        make_pos_line(pos_no="1 1", sale_seq=1),
    ]
    assert values(
        queries.sales_mart(spark, write_pos_warehouse(tmp_path, lines)), "qty"
    ) == [2.0]


def test_rerun_overwrites_only_its_scope_including_emptied_partitions(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    out_of_scope_lines = [
        make_pos_line(item_id="bread"),
        make_pos_line(oper_date=APRIL_16),
    ]
    initial_dir = write_pos_warehouse(
        tmp_path / "first",
        [make_pos_line(), make_pos_line(store_id="V3"), *out_of_scope_lines],
    )
    queries.sales_mart(spark, initial_dir, output_dir=output_dir)

    updated_dir = write_pos_warehouse(
        tmp_path / "second",
        [{**line, "qty": 5.0} for line in [make_pos_line(), *out_of_scope_lines]],
    )
    rerun_df = queries.sales_mart(
        spark, updated_dir, periods=[APRIL_1], lines=["39"], output_dir=output_dir
    )
    assert values(rerun_df, "store_type", "qty") == [("A1", 5.0)]
    assert values(
        Outputs(spark, output_dir).read("sales_mart"),
        "period_start",
        "line_id",
        "store_type",
        "qty",
    ) == [
        (APRIL_1, "12", "A1", 1.0),
        (APRIL_1, "39", "A1", 5.0),
        (APRIL_16, "39", "A1", 1.0),
    ]
    assert values(
        queries.sales_mart(
            spark, initial_dir, store_types=["B1"], output_dir=output_dir
        ),
        "store_id",
    ) == ["V3"]


@pytest.fixture
def late_load(spark, tmp_path):
    """Return a factory for a two-period stored mart and a batch that adds a line and an operating day to the later period."""
    output_dir = str(tmp_path / "out")
    initial_dir = write_pos_warehouse(
        tmp_path / "first", [make_pos_line(), make_pos_line(oper_date=APRIL_16)]
    )
    queries.sales_mart(spark, initial_dir, output_dir=output_dir)
    line, header = (
        make_pos_line(oper_date=day, loaded_at=datetime(2021, 5, 1))
        for day in (APRIL_16, date(2021, 4, 20))
    )
    chain = Chain(spark, write_pos_warehouse(tmp_path / "late", [line], [header]))
    return lambda: StoredMart(chain, Outputs(spark, output_dir)), (
        chain.read("pos_lines"),
        chain.read("pos_headers"),
    )


def test_merge_is_idempotent_and_does_not_rewrite_other_periods(late_load):
    open_mart, batch = late_load
    original_files = open_mart().table.read({"period_start": [APRIL_1]}).inputFiles()
    open_mart().merge(*batch)
    open_mart().merge(*batch)

    table = open_mart().table
    assert values(table.read(), "period_start", "qty", "sale_days") == [
        (APRIL_1, 1.0, 1),
        (APRIL_16, 2.0, 2),
    ]
    assert table.read({"period_start": [APRIL_1]}).inputFiles() == original_files


def test_failed_merge_leaves_mart_unchanged_and_can_be_retried(late_load, monkeypatch):
    def fail_swap(*args):
        raise OSError("stopped before the swap")

    open_mart, batch = late_load
    failing_mart = open_mart()
    monkeypatch.setattr(failing_mart.table._published, "swap", fail_swap)
    with pytest.raises(OSError, match="stopped"):
        failing_mart.merge(*batch)
    assert values(open_mart().table.read(), "qty", "sale_days") == [(1.0, 1), (1.0, 1)]

    open_mart().merge(*batch)
    assert values(open_mart().table.read(), "qty", "sale_days") == [(1.0, 1), (2.0, 2)]


def test_upsert_marks_rows_as_inserted_updated_or_unchanged(spark, tmp_path):
    late_fields = {"loaded_at": datetime(2021, 5, 1)}
    lines = [
        make_pos_line(),
        make_pos_line(**late_fields),
        make_pos_line(sale_seq=2),
        make_pos_line(sale_seq=3, **late_fields),
    ]
    merged_df = queries.sales_mart_upsert(spark, write_pos_warehouse(tmp_path, lines))
    assert values(merged_df, "right(receipt_id, 1)", "status") == [
        ("1", "updated"),
        ("2", "unchanged"),
        ("3", "inserted"),
    ]


def test_upsert_skips_lines_already_ingested_by_rebuild(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    initial_lines = [make_pos_line(), make_pos_line(item_id="bread")]
    queries.sales_mart(
        spark,
        write_pos_warehouse(tmp_path / "early", initial_lines),
        output_dir=output_dir,
    )
    updated_dir = write_pos_warehouse(
        tmp_path / "grown",
        [
            *initial_lines,
            *({**line, "loaded_at": datetime(2021, 4, 9)} for line in initial_lines),
        ],
    )
    queries.sales_mart(spark, updated_dir, lines=["39"], output_dir=output_dir)

    merged_df = queries.sales_mart_upsert(spark, updated_dir, output_dir=output_dir)
    assert values(merged_df, "item_id", "qty", "status") == [
        ("bread", 2.0, "updated"),
        ("milk", 2.0, "unchanged"),
    ]
    assert (
        values(
            queries.sales_mart_upsert(spark, updated_dir, output_dir=output_dir),
            "status",
        )
        == ["unchanged"] * 2
    )


@pytest.mark.parametrize("earlier", ["one period", "a run"])
def test_upsert_backfills_missing_periods(spark, tiny_dir, tiny_sql, tmp_path, earlier):
    if earlier == "a run":
        HalfMonthRun(spark, tiny_dir, str(tmp_path)).advance(until="mart")
    else:
        queries.sales_mart(spark, tiny_dir, periods=[APRIL_1], output_dir=str(tmp_path))
    merged_df = queries.sales_mart_upsert(spark, tiny_dir, output_dir=str(tmp_path))
    assert_same_rows(merged_df.drop("status"), tiny_sql.table("sales_mart"))
    assert set(
        values(merged_df.where(f"period_start = DATE '{APRIL_1}'"), "status")
    ) == {"unchanged"}


@pytest.mark.parametrize(
    "stamp",
    [datetime(2021, 4, 5, 2), datetime(2021, 4, 5, 1), datetime(2021, 4, 2)],
    ids=str,
)
def test_upsert_ingests_lines_with_earlier_or_equal_load_timestamps(
    spark, tmp_path, stamp
):
    output_dir = str(tmp_path / "out")
    line = make_pos_line(loaded_at=datetime(2021, 4, 5, 1))
    header = make_pos_line(loaded_at=datetime(2021, 4, 5, 3))
    queries.sales_mart(
        spark,
        write_pos_warehouse(tmp_path / "first", [line], [header]),
        output_dir=output_dir,
    )
    updated_dir = write_pos_warehouse(
        tmp_path / "grown", [line, make_pos_line(loaded_at=stamp)], [header]
    )
    for status in ("updated", "unchanged"):
        assert values(
            queries.sales_mart_upsert(spark, updated_dir, output_dir=output_dir),
            "qty",
            "status",
        ) == [(2.0, status)]


def test_merge_rejects_batch_that_may_overlap_previous_load(late_load):
    open_mart, (lines_df, headers_df) = late_load
    open_mart().merge(lines_df, headers_df)
    with pytest.raises(AmbiguousBatchError, match="2021-04-16"):
        open_mart().merge(lines_df.union(lines_df), headers_df)


def test_upsert_reads_only_new_files_even_for_same_day_loads(spark, tmp_path):
    input_dir = write_pos_warehouse(tmp_path / "in", [])
    output_dir = str(tmp_path / "out")
    sales = {
        "early": make_pos_line(),
        "later": make_pos_line(oper_date=APRIL_16, loaded_at=datetime(2021, 4, 17)),
    }
    files = [
        add_input_file(input_dir, feed, name, [sales[name]])
        for feed in ("pos_lines", "pos_headers")
        for name in sales
    ]
    queries.sales_mart(spark, input_dir, output_dir=output_dir)
    original_files = Outputs(spark, output_dir).read("sales_mart", APRIL_1).inputFiles()

    for name, qty in [("second", 2.0), ("third 100%", 3.0)]:
        for file in files:
            corrupt_parquet_data(file)
        files = [add_input_file(input_dir, "pos_lines", name, [sales["later"]])]
        merged_df = queries.sales_mart_upsert(spark, input_dir, output_dir=output_dir)
        assert values(merged_df, "qty", "sale_days", "status") == [
            (1.0, 1, "unchanged"),
            (qty, 1, "updated"),
        ]
    assert (
        Outputs(spark, output_dir).read("sales_mart", APRIL_1).inputFiles()
        == original_files
    )


def test_upsert_rebuilds_period_for_corrected_rows_but_not_rows_moved_between_files(
    spark, tmp_path
):
    input_dir = write_pos_warehouse(tmp_path / "in", [])
    output_dir = str(tmp_path / "out")
    add_input_file(
        input_dir,
        "pos_lines",
        "one",
        [make_pos_line(), make_pos_line(oper_date=APRIL_16)],
    )
    add_input_file(input_dir, "pos_lines", "two", [make_pos_line()])
    queries.sales_mart(spark, input_dir, output_dir=output_dir)
    original_files = Outputs(spark, output_dir).read("sales_mart", APRIL_1).inputFiles()

    add_input_file(
        input_dir, "pos_lines", "one", [make_pos_line(oper_date=APRIL_16, qty=7.0)]
    )
    add_input_file(input_dir, "pos_lines", "two", [make_pos_line(), make_pos_line()])
    merged_df = queries.sales_mart_upsert(spark, input_dir, output_dir=output_dir)
    assert values(merged_df, "qty", "status") == [(2.0, "unchanged"), (7.0, "updated")]
    assert (
        Outputs(spark, output_dir).read("sales_mart", APRIL_1).inputFiles()
        == original_files
    )


def test_bucket_count_increases_when_mart_grows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "_BUCKET_ROWS", 4)
    input_dir = write_pos_warehouse(tmp_path / "in", [make_pos_line()])
    outputs = Outputs(spark, str(tmp_path / "out"))
    queries.sales_mart(spark, input_dir, output_dir=outputs.folder)
    add_input_file(
        input_dir,
        "pos_lines",
        "many",
        [make_pos_line(sale_seq=seq) for seq in range(100)],
    )
    merged_df = queries.sales_mart_upsert(spark, input_dir, output_dir=outputs.folder)
    assert values(merged_df.groupBy("status").count(), "status", "count") == [
        ("inserted", 99),
        ("updated", 1),
    ]
    assert StoredMart(Chain(spark, input_dir), outputs).table.n_buckets == 6


def get_scan_ancestors(plan: str, scan_text: str) -> list[list[str]]:
    """Return the path from the root to each plan node containing `scan_text`, excluding subqueries."""
    scan_paths, path = [], []
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        path = [*(node for node in path if node[0] < depth), (depth, line[depth:])]
        if scan_text in line and not any(
            node.startswith("Subquery") for _, node in path
        ):
            scan_paths.append([node for _, node in path])
    return scan_paths


def test_merge_and_change_detection_do_not_shuffle_stored_mart(
    spark, tiny_dir, tiny_sql, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "_BUCKET_ROWS", 1000)
    chain = Chain(spark, tiny_dir)
    outputs = Outputs(spark, str(tmp_path / "it's out"))
    StoredMart(chain.before(date(2021, 5, 1)), outputs).build()
    mart, plans = StoredMart(chain, outputs), []
    original_write = mart.table._write
    monkeypatch.setattr(
        mart.table,
        "_write",
        lambda df, path: plans.append(get_physical_plan(df))
        or original_write(df, path),
    )
    mart.catch_up()

    assert mart.table.n_buckets == 3 and plans
    for plan in [*plans, get_physical_plan(mart.changes())]:
        scan_paths = get_scan_ancestors(plan, "spark_catalog.default.peershelf_")
        assert scan_paths and all(
            "Bucketed: true" in nodes[-1] and "Exchange" not in " ".join(nodes)
            for nodes in scan_paths
        )
    assert_same_rows(mart.changes(), tiny_sql.table("sales_mart_upsert"))


def test_single_period_build_pushes_date_filters_down_to_all_pos_scans(
    spark, tiny_dir, monkeypatch
):
    plans = []

    def capture_plans(action, df_arg_index: int):
        def wrapper(*args):
            plans.append(get_physical_plan(args[df_arg_index], "formatted"))
            return action(*args)

        return wrapper

    monkeypatch.setattr(Table, "replace", capture_plans(Table.replace, 1))
    monkeypatch.setattr(DataFrame, "collect", capture_plans(DataFrame.collect, 0))
    queries.sales_mart(spark, tiny_dir, periods=[APRIL_16])
    scans = re.findall(r"/(pos_\w+)\.parquet\]\n(.*)", "".join(plans))
    assert {table for table, _ in scans} == {"pos_lines", "pos_headers"}
    assert all(
        "GreaterThanOrEqual(oper_date,2021-04-16)" in filters for _, filters in scans
    )
    assert all("LessThan(oper_date,2021-05-01)" in filters for _, filters in scans)


def test_approx_item_reach_is_close_to_exact_counts(spark, dirty_dir, dirty_sql):
    approx_pdf = queries.approx_item_reach(spark, dirty_dir).toPandas()
    joined_pdf = dirty_sql.frame("item_reach").merge(
        approx_pdf, "outer", ["period_start", "item_id"], suffixes=("", "_guess")
    )
    assert (joined_pdf.n_lines == joined_pdf.n_lines_guess).all()
    for count_col in ("n_stores", "n_receipts"):
        error = (joined_pdf[f"{count_col}_guess"] - joined_pdf[count_col]).abs()
        assert ((error <= 2) | (error <= 0.05 * joined_pdf[count_col])).all()


def test_file_count_per_store_type_is_constant_as_types_are_added(
    spark, tmp_path, monkeypatch
):
    def count_files_per_type(n_types: int) -> float:
        store_types = [
            {"store_type": f"T{i}", "store_id": f"V{i}", "line_id": "39"}
            for i in range(n_types)
        ]
        lines = [
            make_pos_line(store_id=store["store_id"], sale_seq=seq)
            for store in store_types
            for seq in range(20)
        ]
        input_dir = write_warehouse(
            tmp_path / str(n_types),
            pos_lines=lines,
            **SMALL_CHAIN_TABLES | {"store_types": store_types},
        )
        return len(queries.sales_mart(spark, input_dir).inputFiles()) / n_types

    monkeypatch.setattr(stored, "_BUCKET_ROWS", 50)
    assert count_files_per_type(30) == count_files_per_type(3) == 2


@pytest.mark.parametrize("broadcast_rows", [500_000, 0])
def test_large_mart_merge_uses_more_tasks_than_buckets(
    spark, tiny_dir, tiny_sql, tmp_path, broadcast_rows
):
    session = spark.newSession()
    session.conf.set("spark.peershelf.bucketRows", 8000)
    session.conf.set("spark.peershelf.broadcastRows", broadcast_rows)
    merged_df = queries.sales_mart_upsert(session, tiny_dir, output_dir=str(tmp_path))
    assert_same_rows(merged_df, tiny_sql.table("sales_mart_upsert"))

    table = StoredMart(Chain(session, tiny_dir), Outputs(session, str(tmp_path))).table
    partition_rows = values(
        merged_df.where(f"period_start = DATE '{APRIL_16}'"),
        "spark_partition_id()",
        "status",
    )
    assert (
        len({partition_id for partition_id, _ in partition_rows}) > table.n_buckets == 1
    )
    partition_dirs = [file.rpartition("/")[0] for file in table.read().inputFiles()]
    assert len(partition_dirs) == len(set(partition_dirs))
