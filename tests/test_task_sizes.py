"""From predictions through modeling, adding stores increases the partition count rather than the partition size."""

import re
from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from peershelf.operators import labels
from peershelf.plans import flow
from peershelf.plans.catalog import discover_queries
from peershelf.plans.comparison import queries as comparison
from tests.compare import assert_same_rows, get_physical_plan, values

pytestmark = pytest.mark.usefixtures("shared_preparation")

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def dealt_rows(spark, tiny_sql) -> int:
    """Return a rows-per-partition target low enough that the tiny dataset needs more partitions than cores."""
    return (
        tiny_sql.table("model_frame").num_rows // spark.sparkContext.defaultParallelism
    )


@pytest.fixture(scope="module")
def session(spark, dealt_rows):
    session = spark.newSession()
    session.conf.set("spark.peershelf.dealtRows", dealt_rows)
    return session


def assert_shuffles_sized_by_row_count(df: DataFrame) -> None:
    """Assert that every shuffle on store_id and line_id has an explicit partition count above the core count."""
    shuffles = re.findall(
        r"hashpartitioning\(store_id#[^)]*line_id#[^)]* (\d+)\), (\w+)",
        get_physical_plan(df),
    )
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    assert shuffles and all(
        int(n_partitions) > n_cores and origin == "REPARTITION_BY_NUM"
        for n_partitions, origin in shuffles
    )


def test_model_frame_has_bounded_partition_sizes(
    session, dealt_rows, tiny_dir, tiny_sql
):
    df = QUERIES["model_frame"](session, tiny_dir)
    assert_shuffles_sized_by_row_count(df)
    assert (
        max(values(df.groupBy(spark_partition_id()).count(), "count")) <= 2 * dealt_rows
    )
    assert_same_rows(df, tiny_sql.table("model_frame"))


MODELING_TABLES = [
    "model_accuracy",
    "store_forest_promo_scores",
    "store_forest_scores",
    "store_ridge_scores",
    "model_frame_profile",
    "standardised_features",
]


@pytest.mark.parametrize("name", MODELING_TABLES)
def test_modeling_shuffles_are_sized_by_row_count(session, tiny_dir, name):
    assert_shuffles_sized_by_row_count(QUERIES[name](session, tiny_dir))


def test_model_accuracy_is_independent_of_partition_count(spark, session, tiny_dir):
    assert_same_rows(
        *(
            QUERIES["model_accuracy"](spark_session, tiny_dir)
            for spark_session in (session, spark)
        )
    )


def test_model_comparison_shuffles_are_sized_by_row_count(
    session, tiny_dir, monkeypatch
):
    monkeypatch.setattr(
        comparison, "materialize", materialize_spy := Mock(wraps=comparison.materialize)
    )
    assert comparison.model_comparison(session, tiny_dir).count() > 0
    assert_shuffles_sized_by_row_count(materialize_spy.call_args.args[0])


def test_store_model_training_and_evaluation_shuffles_are_sized_by_row_count(
    session, tiny_dir, tiny_sql, monkeypatch
):
    monkeypatch.setattr(
        flow,
        "apply_store_models",
        apply_models_spy := Mock(wraps=flow.apply_store_models),
    )
    accuracy_df = QUERIES["store_logit_accuracy"](session, tiny_dir)
    assert_shuffles_sized_by_row_count(apply_models_spy.call_args.args[1])
    assert_shuffles_sized_by_row_count(accuracy_df)
    assert_same_rows(accuracy_df, tiny_sql.table("store_logit_accuracy"))


def test_recommendation_and_outcome_shuffles_are_sized_by_row_count(
    session, tiny_dir, tiny_sql
):
    pipeline = flow.ScoringPipeline(
        session, tiny_dir, tables=flow.ADVICE_TABLES, outcomes=True
    )
    for df in (pipeline.scored.weakest, pipeline.scored.best, pipeline.outcomes):
        assert_shuffles_sized_by_row_count(df)
    assert_same_rows(
        QUERIES["recommendation_outcomes"](session, tiny_dir),
        tiny_sql.table("recommendation_outcomes"),
    )


def test_attach_labels_keeps_partition_sizes_bounded_when_stores_are_not_broadcast(
    spark, frame
):
    session = spark.newSession()
    n_partitions = 5 * max(spark.sparkContext.defaultParallelism, 8)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    store_ids = [f"V{number}" for number in range(10 * n_partitions)]
    key_schema = "store_id string, store_type string, line_id string, item_id string, period_start date"
    predictions_df = frame(
        key_schema,
        [(store, "A1", "39", "tea", date(2021, 4, 1)) for store in store_ids],
        session,
    )
    outcome_rows = [
        (store, "A1", "39", "tea", date(2021, 4, 16), 1, 2.0) for store in store_ids
    ]
    outcomes_df = frame(
        f"{key_schema}, label int, daily_qty double", outcome_rows, session
    )
    store_rows = [
        (store_ids[1], date(2021, 4, 15)),
        *((store, None) for store in store_ids[2:]),
    ]
    stores_df = frame(
        "store_id string, close_date date", store_rows, session
    ).dropDuplicates(["store_id"])
    labeled_df = labels.attach_labels(
        predictions_df, outcomes_df, stores_df, n_partitions
    )

    assert sorted(values(labeled_df, "store_id")) == sorted(store_ids[2:])
    assert max(values(labeled_df.groupBy(spark_partition_id()).count(), "count")) <= 25
