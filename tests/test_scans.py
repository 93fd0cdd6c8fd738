"""Tests that tasks which buffer scanned rows get small input splits, regardless of the session's split size."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from peershelf.plans.comparison import queries as comparison
from peershelf.session import short_scans
from peershelf.sources.scratch import Scratch
from tests.compare import assert_same_rows, values

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
SMALL_SPLIT_BYTES = str(16 * 1024 * 1024)


@pytest.fixture
def session(spark):
    """Create a session with an explicit split size, as cluster defaults might set."""
    session = spark.newSession()
    session.conf.set(MAX_PARTITION_BYTES_KEY, "128m")
    return session


@pytest.fixture
def splits_of(monkeypatch):
    """Return a function that looks up the split sizes used to scan a table when materializing results."""
    scans, original_store = [], Scratch.store

    def spy_store(scratch, df, *partition_by):
        scans.extend(
            (file, df.sparkSession.conf.get(MAX_PARTITION_BYTES_KEY))
            for file in df.inputFiles()
        )
        return original_store(scratch, df, *partition_by)

    monkeypatch.setattr(Scratch, "store", spy_store)
    return lambda table: {size for file, size in scans if f"/{table}" in file}


def test_larger_file_increases_task_count_not_task_size(session, tmp_path):
    session.conf.set("spark.peershelf.scanBytes", 16_000)
    for n_rows in (10_000, 40_000):
        path = str(tmp_path / f"{n_rows}.parquet")
        pq.write_table(
            pa.table({"id": range(n_rows)}),
            path,
            row_group_size=1000,
            compression="none",
        )
        with short_scans(session):
            rows_per_task = values(
                session.read.parquet(path).groupBy(spark_partition_id()).count(),
                "count",
            )
        assert sum(rows_per_task) == n_rows and max(rows_per_task) <= 2000


@pytest.mark.parametrize(
    "own, inside",
    [
        (None, SMALL_SPLIT_BYTES),
        ("128m", SMALL_SPLIT_BYTES),
        ("134217728", SMALL_SPLIT_BYTES),
        ("1MB", "1MB"),
    ],
)
def test_short_scans_keeps_smaller_split_size_and_restores_config_on_failure(
    spark, own, inside
):
    session = spark.newSession()
    if own:
        session.conf.set(MAX_PARTITION_BYTES_KEY, own)
    with pytest.raises(InterruptedError), short_scans(session):
        assert session.conf.get(MAX_PARTITION_BYTES_KEY) == inside
        raise InterruptedError
    assert session.conf.get(MAX_PARTITION_BYTES_KEY, None) == own


def test_forest_scoring_scans_pos_lines_in_small_splits(session, splits_of, tiny_dir):
    session.conf.set("spark.peershelf.taskBytes", 0)
    assert comparison.store_forest_scores(session, tiny_dir).count() > 0
    assert splits_of("pos_lines") == {SMALL_SPLIT_BYTES}


def test_model_frame_profile_scans_materialized_aggregate_in_small_splits(
    session, splits_of, tiny_dir, tiny_sql
):
    session.conf.set("spark.peershelf.taskBytes", 0)
    assert_same_rows(
        comparison.model_frame_profile(session, tiny_dir),
        tiny_sql.table("model_frame_profile"),
    )
    assert splits_of("colocate") == {SMALL_SPLIT_BYTES}
