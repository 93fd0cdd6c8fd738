"""Output tables, scratch storage, reports, text extracts and the warehouse import."""

import csv
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import MagicMock

import pyarrow.parquet as pq
import pytest

from peershelf.session import run_concurrently
from peershelf.sources.database import CatalogTable, JdbcTable, import_tables
from peershelf.sources.extracts import EXTRACT_SCHEMA, ExtractLoader
from peershelf.sources.files import Folder
from peershelf.sources.reports import (
    ReportTable,
    publish_reports,
    read_report,
    write_report,
)
from peershelf.sources.schemas import SchemaError
from peershelf.sources.scratch import (
    IterationCheckpointer,
    Scratch,
    materialize,
    get_shared_folder,
    temporary_tables,
)
from peershelf.sources.table import Table
from peershelf.sources.warehouse import Warehouse
from tests.compare import read_csv_rows, get_physical_plan, values
from tests.made_up import APRIL_1


def test_partition_overwrite_preserves_other_partitions_and_is_visible_to_all_readers(
    spark, frame, tmp_path
):
    special_keys = ["01", "a/b", "x=1%", "{*}", "é 형"]
    table = Table(spark, tmp_path / "t", ["k"])
    table.replace(frame("k string, v int", [(key, 1) for key in special_keys]))
    table.replace(frame("k string, v int", [("a/b", 2)]), {"k": ["a/b", "x=1%"]})

    expected = [("01", 1), ("a/b", 2), ("{*}", 1), ("é 형", 1)]
    assert values(Table(spark, tmp_path / "t").read(), "k", "v") == expected
    assert values(table.read({"k": ["{*}", "01", "none"]}), "k") == ["01", "{*}"]
    assert values(spark.read.parquet(str(tmp_path / "t")), "k", "v") == expected
    assert (
        sorted(
            (row["k"], row["v"]) for row in pq.read_table(tmp_path / "t").to_pylist()
        )
        == expected
    )
    assert table.replace(frame("k string, v int", [])).collect() == []
    assert len(list(tmp_path.glob("_history/t/*/old/*/*.parquet"))) == 6


def test_nested_partition_overwrite_leaves_other_files_unchanged(
    spark, frame, tmp_path
):
    def make_df(*rows):
        return frame("k string, part string, v int", rows)

    table = Table(spark, tmp_path / "t", ["k", "part"])
    table.replace(
        make_df(
            ("a", "x", 1), ("a", "y", 1), ("a", None, 1), ("b", "x", 1), ("b", "y", 1)
        )
    )
    files_before = set(table.read().inputFiles())
    for value in (2, 3):
        assert values(
            table.replace(make_df(("a", "x", value)), {"k": ["a"], "part": ["x"]}), "v"
        ) == [value]
    table.replace(make_df(), {"part": ["y"]})
    with pytest.raises(ValueError, match="outside"):
        table.replace(make_df(("a", "z", 9)), {"part": ["x"]})
    with pytest.raises(ValueError, match="cannot single out"):
        table.read({"v": [1]})

    stored_df = Table(spark, tmp_path / "t").read()
    assert values(stored_df, "k", "part", "v") == [
        ("a", None, 1),
        ("a", "x", 3),
        ("b", "x", 1),
    ]
    assert len(files_before & set(stored_df.inputFiles())) == 2


@pytest.mark.parametrize("scope", [None, {"k": [0, 1, 2]}], ids=["whole", "partitions"])
def test_data_and_metadata_commit_atomically_when_any_rename_fails(
    spark, tmp_path, monkeypatch, scope
):
    original_move, n_moves_left = Folder.move, 0

    def move_or_fail(*args):
        nonlocal n_moves_left
        if (n_moves_left := n_moves_left - 1) < 0:
            raise OSError("stopped")
        original_move(*args)

    def write(write_id: int) -> None:
        df = spark.range(write_id % 2, write_id % 2 + 2, 1, 1).selectExpr(
            "id AS k", f"{write_id} AS v"
        )
        Table(spark, tmp_path / "t", ["k"]).replace(df, scope, {"number": write_id})

    write(99)
    for n_moves in range(8 if scope else 4):
        n_moves_left = n_moves
        with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
            patch.setattr(Folder, "move", move_or_fail)
            write(n_moves)
        reopened, expected_id = Table(spark, tmp_path / "t"), n_moves or 99
        assert reopened.marks == {"number": expected_id}
        assert values(reopened.read(), "k", "v") == [
            (expected_id % 2, expected_id),
            (expected_id % 2 + 1, expected_id),
        ]


def test_plain_csv_reader_sees_only_latest_report_with_all_columns(
    spark, frame, tmp_path
):
    def make_df(*rows):
        return frame("line string, name string", rows)

    report = ReportTable(spark, tmp_path / "divided", ["line"])
    report.replace(make_df(("007", "old"), ("12", "kept")))
    assert values(
        report.replace(make_df(("007", "new")), {"line": ["007"]}), "line", "name"
    ) == [("007", "new")]
    assert read_csv_rows(tmp_path / "divided") == [
        {"line": "007", "name": "new"},
        {"line": "12", "name": "kept"},
    ]

    publish_reports(
        spark,
        tmp_path / "set",
        {"all": make_df(("1", "old")), "faults": make_df(("1", "old"))},
    )
    publish_reports(
        spark, tmp_path / "set", {"all": make_df(("2", "new")), "faults": make_df()}
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        publish_reports(
            spark,
            tmp_path / "set",
            {"all": make_df(), "faults": spark.range(1).selectExpr("1 div id")},
        )
    assert (
        read_csv_rows(tmp_path / "set" / "all")
        == read_csv_rows(tmp_path / "set")
        == [{"line": "2", "name": "new"}]
    )


def test_scratch_keeps_only_latest_checkpoint_and_cleans_up_on_exit(spark):
    def count_folders(prefix: str) -> int:
        return len(list(Path(get_shared_folder(spark)).glob(f"{prefix}-*")))

    checkpointer = IterationCheckpointer("doubling")
    df = spark.range(1, 2)
    for _ in range(3):
        df = checkpointer.store(df.selectExpr("2 * id AS id"))
        assert count_folders("doubling") == 1
    with Scratch(spark, "briefly") as scratch:
        assert values(scratch.store(df), "id") == [8] and count_folders("briefly") == 1
    assert count_folders("briefly") == 0


def test_temporary_tables_cleans_up_materialized_data_on_exit(spark):
    paths_before = set(Path(get_shared_folder(spark)).iterdir())
    with temporary_tables():
        materialized_dfs = run_concurrently(
            spark, *[lambda: materialize(spark.range(3), "inner")] * 2
        )
        assert [df.count() for df in materialized_dfs] == [3, 3]
    assert set(Path(get_shared_folder(spark)).iterdir()) == paths_before


def test_failed_or_out_of_scope_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, tmp_path / "t", ["k"])
    table.replace(spark.range(2).selectExpr("'a' AS k", "id"))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(spark.range(9).selectExpr("'a' AS k", "1 div (8 - id) AS id"))
    with pytest.raises(ValueError, match="outside"):
        table.replace(spark.range(1).selectExpr("'b' AS k", "id"), {"k": ["a"]})
    assert values(Table(spark, tmp_path / "t").read(), "k", "id") == [
        ("a", 0),
        ("a", 1),
    ]


def test_compaction_preserves_rows_and_metadata(spark, tmp_path):
    table = Table(spark, tmp_path / "t", ["k"])
    for batch_id in range(2):
        table.append(spark.range(4).selectExpr("'a' AS k", "id"), {"batch": batch_id})
    table.compact()
    assert (len(table.read().inputFiles()), table.read().count(), table.marks) == (
        1,
        8,
        {"batch": 1},
    )


def test_conflicting_concurrent_write_is_rejected(spark, tmp_path):
    first_writer = Table(spark, tmp_path / "t")
    second_writer = Table(spark, tmp_path / "t")
    first_writer.append(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.append(spark.range(5))
    assert Table(spark, tmp_path / "t").read().count() == 1


def test_shared_folder_requires_checkpoint_dir_on_a_cluster():
    def make_cluster_session(conf: dict):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert (
        get_shared_folder(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_cluster_session({}))


def test_reports_preserve_special_characters(spark, frame, tmp_path):
    # Synthetic names covering the edge cases of CSV quoting.
    names = [
        'a "b", c',
        "two\nlines",
        "cr\r\nlf",
        "\ttab ",
        "back\\slash\\",
        "우유　é",
        None,
    ]
    df = frame("n int, name string", enumerate(names))
    write_report(df.coalesce(1), str(tmp_path / "report"))

    assert values(
        read_report(spark, str(tmp_path / "report"), df.schema), "n", "name"
    ) == list(enumerate(names))
    with next((tmp_path / "report").glob("*.csv")).open(
        encoding="utf-8", newline=""
    ) as report_file:
        assert [row["name"] or None for row in csv.DictReader(report_file)] == names


def test_extract_load_casts_types_quarantines_bad_records_and_is_idempotent(
    spark, tmp_path
):
    # Synthetic records, most of them deliberately invalid.
    valid_record = (
        " V1 ,20210401,01,7,007,2,150.5,.,10,0,1,01,N,2021-04-02 01:02:03.000456"
    )
    corruptions = [
        (",2,", ",.,"),
        ("150.5", "NaN"),
        ("007", " "),
        ("20210401", "20210431"),
        (",10,", ",ten,"),
        (",N,", ",N,x,"),
    ]
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "first.csv").write_text(
        "\n".join(
            [
                ",".join(EXTRACT_SCHEMA),
                valid_record,
                *(valid_record.replace(*pair) for pair in corruptions),
            ]
        )
    )
    ExtractLoader(spark, tmp_path).load(str(landing_dir))
    (landing_dir / "second.csv").write_text(
        "\n".join([",".join(EXTRACT_SCHEMA), valid_record])
    )
    loader = ExtractLoader(spark, tmp_path)
    loader.load(str(landing_dir))
    loader.load(str(landing_dir))

    expected = (
        "V1",
        APRIL_1,
        "01",
        7,
        "007",
        2.0,
        150.5,
        None,
        10.0,
        0.0,
        "1",
        "01",
        "N",
        datetime(2021, 4, 2, 1, 2, 3, 456),
    )
    assert values(
        Warehouse(spark, str(tmp_path)).raw("pos_lines"), *EXTRACT_SCHEMA
    ) == [expected, expected]
    assert values(loader.summary(), "status", "oper_date", "n_rows", "gross") == [
        ("bad_number", APRIL_1, 2, None),
        ("loaded", APRIL_1, 2, 602.0),
        ("malformed", None, 1, 301.0),
        ("malformed", APRIL_1, 2, 602.0),
        ("no_item", APRIL_1, 1, 301.0),
    ]
    assert any(
        '"vat":"ten"' in text for text in values(loader.quarantine.read(), "text")
    )


def test_large_extract_loads_without_shuffle_or_cache(
    tight_spark, tmp_path, monkeypatch
):
    # One synthetic record per day; the first is missing its quantity.
    template = "V1,202104{:02d},01,7,007,{},150,.,10,0,1,01,N,2021-05-02 01:02:03"
    records = [template.format(day, day - 1 or ".") for day in range(1, 6)]
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "days.csv").write_text(
        "\n".join([",".join(EXTRACT_SCHEMA), *records])
    )
    loader = ExtractLoader(tight_spark, tmp_path)
    shared_folder = Folder(tight_spark, get_shared_folder(tight_spark))
    plans = []
    original_write = loader.loaded._write
    scratch_before = set(shared_folder.names())
    monkeypatch.setattr(
        loader.loaded,
        "_write",
        lambda df, path: plans.append(get_physical_plan(df))
        or original_write(df, path),
    )
    loader.load(str(tmp_path / "landing"))

    assert (
        len(plans) == 1
        and "Exchange" not in plans[0]
        and "InMemoryTableScan" not in plans[0]
    )
    assert values(loader.loaded.read(), "day(oper_date)", "qty") == [
        (2, 1.0),
        (3, 2.0),
        (4, 3.0),
        (5, 4.0),
    ]
    assert values(loader.quarantine.read(), "oper_date", "status") == [
        (APRIL_1, "bad_number")
    ]
    assert set(shared_folder.names()) == scratch_before


def test_import_casts_audits_and_refreshes_tables(spark, tmp_path):
    source_df = spark.sql(
        "SELECT 'a' AS ITEM_ID, 7 AS REGION_ID, 'b' AS COMPONENT_ID, 2.50 AS FACTOR, 0 AS extra"
    )
    source_df.createTempView("live")
    sources = {"set_components": CatalogTable("live")}
    assert [
        tuple(row) for row in import_tables(spark, sources, str(tmp_path)).collect()
    ] == [("set_components", 1, 1, True)]
    assert tuple(Warehouse(spark, str(tmp_path)).read("set_components").first()) == (
        "a",
        "7",
        "b",
        2.5,
    )
    source_df.union(source_df).createOrReplaceTempView("live")
    assert values(
        import_tables(spark, sources, str(tmp_path)), "n_stored", "intact"
    ) == [(2, True)]
    assert Warehouse(spark, str(tmp_path)).read("set_components").count() == 2
    with pytest.raises(SchemaError, match="target_market"):
        import_tables(spark, {"target_items": CatalogTable("live")}, str(tmp_path))


def test_jdbc_read_is_partitioned_across_connections():
    spark = MagicMock()
    spark.read.load.return_value.first.return_value = (APRIL_1, date(2021, 5, 17))
    # The URL and password are dummy values.
    source = JdbcTable(
        "jdbc:example://warehouse.invalid/sales",
        "dw.lines",
        {"password": "made-up"},
        connections=4,
    )
    source.read(spark, "oper_date")

    expected = {
        "partitionColumn": "oper_date",
        "lowerBound": "2021-04-01",
        "upperBound": "2021-05-17",
        "numPartitions": 4,
    }
    options = spark.read.load.call_args.kwargs
    assert (
        options.items()
        >= {**expected, "dbtable": "dw.lines", "password": "made-up"}.items()
    )
    assert "made-up" not in repr(source)

    spark.read.load.return_value.first.side_effect = [(APRIL_1, APRIL_1), (1, 900)]
    source.read(spark, "oper_date", "sale_seq")
    assert (
        spark.read.load.call_args.kwargs.items()
        >= {"partitionColumn": "sale_seq", "upperBound": "900"}.items()
    )


def test_partition_discovery_tasks_are_capped_at_default_parallelism(spark, tmp_path):
    sc = spark.sparkContext
    table = Table(spark, tmp_path / "t", ["k"])
    n_partitions = sc.defaultParallelism + 40
    tracker = sc.statusTracker()
    table.replace(spark.range(n_partitions).selectExpr("string(id) AS k", "id AS v"))

    def read_in_job_group():
        sc.setJobGroup("listing", "opening a table")
        return table.read()

    assert values(run_concurrently(spark, read_in_job_group)[0], "v") == list(
        range(n_partitions)
    )
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    stages = [
        stage
        for job in tracker.getJobIdsForGroup("listing")
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert (
        0
        < sum(tracker.getStageInfo(stage).numTasks for stage in stages)
        <= sc.defaultParallelism
    )
    assert (
        spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism", None)
        is None
    )
