"""Tests for runs that build on stored results: stored-model scoring, scoped reruns, rollover, reports and handover."""

from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow.compute import field

from peershelf.config import DEFAULT_RULES, Schedule, Selection
from peershelf.keys import STORE_LINE_KEY
from peershelf.plans import flow
from peershelf.plans.advice.queries import (
    recommendation_list,
    starter_ranges,
    swap_report,
)
from peershelf.plans.flow import ITEM_KEY, Outputs
from peershelf.plans.runs import advice, handover, queries
from peershelf.plans.scoring.queries import store_logit_fit
from peershelf.plans.training.queries import scoring_set, training_set
from peershelf.sources.schemas import SchemaError
from tests.compare import SqlResults, assert_same_rows, read_csv_rows, values
from tests.made_up import (
    APRIL_1,
    APRIL_16,
    MAY_1,
    copy_with_pos_filter,
    write_warehouse,
)

PART = Selection(["39"], ["A1"])
IN_PART = "line_id == '39' and store_type == 'A1'"


def refuse(*arguments):
    raise OSError("refused")


def test_stored_model_recommendations_need_only_scoring_period_sales(
    spark, tiny_dir, tiny_sql, tmp_path, monkeypatch
):
    models_dir = str(tmp_path / "models")
    store_logit_fit(spark, tiny_dir, output_dir=models_dir)
    recommendations = recommendation_list(
        spark, tiny_dir, schedule=Schedule(score_period=MAY_1)
    )
    in_period = (field("oper_date") >= MAY_1) & (field("oper_date") < date(2021, 5, 16))
    may_dir = copy_with_pos_filter(tiny_dir, tmp_path / "may", in_period)
    model_files = sorted(Path(models_dir).rglob("*"))

    monkeypatch.setattr(flow.logistic, "fit_small_groups", refuse)
    actual = queries.stored_model_advice(spark, may_dir, models_dir=models_dir)
    assert sorted(Path(models_dir).rglob("*")) == model_files
    assert_same_rows(
        actual.where("kind IS NOT NULL").select(*ITEM_KEY, "kind"),
        recommendations.select(*ITEM_KEY, "kind"),
    )

    expected = tiny_sql.frame("item_predictions", MAY_1).merge(
        tiny_sql.frame("store_logit_fit"), "left", STORE_LINE_KEY
    )
    logits = expected.eval("intercept + b_tfidf * pred_tfidf + b_qty * pred_qty")
    expected["probability"] = (1 + np.tanh(logits / 2)) / 2
    columns = [*ITEM_KEY, "pred_qty", "real_qty", "probability"]
    assert_same_rows(actual.select(*columns), expected[columns], rtol=1e-5, atol=2e-6)
    invariants = (
        "(kind <=> 'add') = (out_item_id IS NOT NULL)",
        f"model_period <=> nvl2(predicted, DATE '{APRIL_1}', NULL)",
    )
    assert set(values(actual, *invariants)) == {(True, True)}


def test_missing_or_incompatible_models_fail_before_any_write(
    spark, tiny_dir, tmp_path
):
    options = {
        "models_dir": str(tmp_path / "models"),
        "output_dir": str(tmp_path / "out"),
    }
    with pytest.raises(FileNotFoundError):
        queries.stored_model_advice(spark, tiny_dir, **options)
    incompatible_models = spark.range(1).selectExpr(
        f"DATE '{APRIL_1}' AS period_start", "id"
    )
    Outputs(spark, options["models_dir"]).publish(
        incompatible_models, "store_models", [APRIL_1]
    )
    with pytest.raises(SchemaError, match="store_models"):
        queries.stored_model_advice(spark, tiny_dir, **options)
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("job", "period"),
    [(training_set, APRIL_1), (scoring_set, MAY_1), (recommendation_list, None)],
)
def test_scoped_run_matches_filtered_full_run(spark, data_dir, sql, job, period):
    assert_same_rows(
        job(spark, data_dir, selection=PART),
        sql.frame(job.__name__, period).query(IN_PART),
    )


def test_rerun_overwrites_only_selected_partitions_and_recovers_from_failure(
    spark, data_dir, sql, tmp_path, monkeypatch
):
    early_sql = SqlResults(
        copy_with_pos_filter(data_dir, tmp_path / "early", field("loaded_at") < MAY_1)
    )
    outputs = Outputs(spark, str(tmp_path / "out"))
    recommendations = queries.scoped_advice_rerun(
        spark, data_dir, output_dir=outputs.folder
    )
    expected_in_scope = sql.frame("recommendation_list").query(IN_PART)
    assert_same_rows(recommendations.where("run = 2").drop("run"), expected_in_scope)
    assert_same_rows(
        recommendations.where("run = 1").drop("run"),
        early_sql.frame("recommendation_list").query(f"not ({IN_PART})"),
    )
    assert set(expected_in_scope.pred_qty) != set(
        early_sql.frame("recommendation_list").query(IN_PART).pred_qty
    )
    for table, period in {"training_set": APRIL_1, "scoring_set": APRIL_16}.items():
        stored = outputs.read(table).drop("period_start")
        assert_same_rows(stored.where(IN_PART), sql.frame(table, period).query(IN_PART))
        assert_same_rows(
            stored.where(f"not ({IN_PART})"),
            early_sql.frame(table, period).query(f"not ({IN_PART})"),
        )

    out_of_scope_files = {
        file
        for file in recommendations.inputFiles()
        if "/line_id=39/store_type=A1/" not in file
    }
    recommendations = recommendations.toArrow()
    with monkeypatch.context() as patch, pytest.raises(OSError, match="refused"):
        patch.setattr(advice, "write_advice", refuse)
        queries.scoped_advice_rerun(spark, data_dir, run=3, output_dir=outputs.folder)
    assert_same_rows(
        outputs.read("recommendation_list").drop("period_start"), recommendations
    )
    rerun = queries.scoped_advice_rerun(spark, data_dir, output_dir=outputs.folder)
    assert_same_rows(rerun, recommendations)
    assert out_of_scope_files and out_of_scope_files < set(rerun.inputFiles())


def test_rollover_prepares_only_new_period_and_matches_fresh_run(
    spark, tiny_dir, tiny_sql, tmp_path
):
    outputs = Outputs(spark, str(tmp_path / "out"))
    changes = queries.half_month_rollover(spark, tiny_dir, output_dir=outputs.folder)
    expected_after = recommendation_list(
        spark, tiny_dir, schedule=Schedule(APRIL_16, MAY_1)
    ).toArrow()
    expected_before = tiny_sql.table("recommendation_list")
    for period, suffix, expected in [
        (APRIL_16, "before", expected_before),
        (MAY_1, "after", expected_after),
    ]:
        assert_same_rows(
            outputs.read("recommendation_list", period).drop("period_start", "run"),
            expected,
        )
        actual = changes.selectExpr(
            *ITEM_KEY, f"kind_{suffix} AS kind", f"pred_qty_{suffix} AS pred_qty"
        )
        assert_same_rows(
            actual.where("kind IS NOT NULL"), expected.select(actual.columns)
        )

    changes = changes.toArrow()
    new_sales_dir = copy_with_pos_filter(
        tiny_dir, tmp_path / "may", field("oper_date") >= MAY_1
    )
    assert_same_rows(
        queries.half_month_rollover(spark, new_sales_dir, output_dir=outputs.folder),
        changes,
    )


def test_rollover_with_late_arriving_sales_preserves_published_outputs(
    spark, tiny_dir, tiny_sql, tmp_path
):
    outputs = Outputs(spark, str(tmp_path / "out"))
    early_dir = copy_with_pos_filter(
        tiny_dir, tmp_path / "early", field("loaded_at") < MAY_1
    )
    published = recommendation_list(
        spark, early_dir, output_dir=outputs.folder
    ).toArrow()
    assert published.num_rows != tiny_sql.table("recommendation_list").num_rows
    prediction_files = set(outputs.read("item_predictions", APRIL_16).inputFiles())

    changes = queries.half_month_rollover(spark, tiny_dir, output_dir=outputs.folder)
    assert_same_rows(
        outputs.read("recommendation_list", APRIL_16).drop("period_start", "run"),
        published,
    )
    assert (
        set(outputs.read("item_predictions", APRIL_16).inputFiles()) == prediction_files
    )
    assert changes.where("kind_before IS NOT NULL").count() == published.num_rows


def test_swap_report_writes_sorted_csv_and_overwrites_on_rerun(
    spark, tiny_dir, dirty_dir, dirty_sql, tmp_path
):
    swap_report(spark, tiny_dir, output_dir=str(tmp_path))
    expected = dirty_sql.table("swap_report")
    assert_same_rows(swap_report(spark, dirty_dir, output_dir=str(tmp_path)), expected)

    report = pd.DataFrame(read_csv_rows(tmp_path / "reports" / "swaps")).replace(
        "", None
    )
    assert (
        report.position.astype(int)
        == report.groupby(["rule", "store_type", "line_id"]).cumcount() + 1
    ).all()
    assert_same_rows(expected, pa.Table.from_pandas(report).cast(expected.schema))


def test_starter_ranges_rerun_overwrites_only_selected_partition(
    spark, data_dir, sql, tmp_path
):
    expected = sql.frame("starter_ranges")
    line_id = expected.line_id[0]
    store_type = expected.store_type[0]
    partition_filter = f"line_id == '{line_id}' and store_type == '{store_type}'"
    outputs = Outputs(spark, str(tmp_path))
    existing = spark.createDataFrame(sql.table("starter_ranges")).selectExpr(
        *STORE_LINE_KEY,
        f"DATE '{APRIL_16}' AS period_start",
        "item_id",
        "0 AS rank",
        "reach",
        "mean_share",
        "already_sold",
    )
    outputs.publish(existing, "starter_ranges", [APRIL_16])
    rerun = starter_ranges(
        spark,
        data_dir,
        selection=Selection([line_id], [store_type]),
        output_dir=outputs.folder,
    )
    assert_same_rows(rerun, expected.query(partition_filter))
    assert (
        outputs.read("starter_ranges").where("rank = 0").count()
        == len(expected.query(f"not ({partition_filter})"))
        > 0
    )


def test_handover_exposes_only_latest_successful_run_to_readers(
    spark, tiny_dir, tiny_sql, tmp_path, monkeypatch
):
    early_sql = SqlResults(
        copy_with_pos_filter(tiny_dir, tmp_path / "early", field("loaded_at") < MAY_1)
    )
    output_dir = tmp_path / "out"
    counts = queries.run_handover(
        spark, tiny_dir, output_dir=str(output_dir)
    ).toPandas()
    with monkeypatch.context() as patch, pytest.raises(Exception, match="broken off"):
        patch.setattr(
            handover,
            "swap_table",
            lambda shelves: shelves.swaps.where("raise_error('broken off') IS NULL"),
        )
        queries.run_handover(spark, str(tmp_path / "early"), output_dir=str(output_dir))

    tables = [
        ("training_set", APRIL_1, ["item_id"]),
        ("peer_list", APRIL_1, ["peer_id"]),
    ]
    tables += [
        ("scoring_set", APRIL_16, ["item_id"]),
        ("recommendation_list", None, ["item_id"]),
    ]
    for name, period, key_cols in [
        *tables,
        ("swap_recommendations", None, ["subclass", "rank"]),
    ]:
        assert_same_rows(pq.read_table(output_dir / name), tiny_sql.table(name, period))
        before, after = (
            reference.frame(name, period)[[*STORE_LINE_KEY, *key_cols]]
            for reference in (early_sql, tiny_sql)
        )
        joined = (
            before.assign(n_before=1)
            .merge(after.assign(n_after=1), "outer")
            .fillna({"n_before": 0, "n_after": 0})
        )
        joined = joined.drop(columns=key_cols).assign(
            n_added=1 - joined.n_before, n_removed=1 - joined.n_after
        )
        expected = joined.groupby(STORE_LINE_KEY).sum().astype(int).reset_index()
        assert_same_rows(counts[counts.table_name == name][expected.columns], expected)
    assert counts.n_added.sum() > 0 < counts.n_removed.sum()


def test_handover_preserves_empty_table_schemas_and_does_not_overwrite_working_tables(
    spark, tiny_sql, tmp_path
):
    warehouse_dir = write_warehouse(tmp_path / "in")
    assert queries.run_handover(
        spark, warehouse_dir, output_dir=str(tmp_path / "out")
    ).isEmpty()
    assert_same_rows(
        pq.read_table(tmp_path / "out" / "peer_list"),
        tiny_sql.table("peer_list", APRIL_1)[:0],
    )

    working_catalog = Outputs(spark, str(tmp_path / "working"))
    working_catalog.publish(
        spark.range(1).selectExpr(f"DATE '{APRIL_1}' AS period_start", "id"),
        "peer_list",
        [APRIL_1],
    )
    with pytest.raises(ValueError, match="folder of its own"):
        queries.run_handover(spark, warehouse_dir, output_dir=working_catalog.folder)


def test_handover_compares_key_arrays_instead_of_shuffling_every_pair(spark, tmp_path):
    def write_and_load_keys(run: str, start: int, end: int):
        key_expr = "string(nullif(id, 1))"
        df = spark.range(start, end, numPartitions=2).selectExpr(
            *("'A1' AS store_type", "'39' AS line_id", "'V1' AS store_id", "1 AS rank"),
            *(
                f"{key_expr} AS {column}"
                for column in ("item_id", "peer_id", "subclass")
            ),
        )
        for name in tables:
            df.write.parquet(str(tmp_path / run / name))
        return handover.HandoverExporter(
            spark, str(tmp_path / run), Schedule(), DEFAULT_RULES
        ).keys()

    tables = [
        "peer_list",
        "recommendation_list",
        "scoring_set",
        "swap_recommendations",
        "training_set",
    ]
    before = write_and_load_keys("before", 0, 500)
    after = write_and_load_keys("after", 1, 503)
    assert before.count() <= 2 * len(tables)
    counts = values(
        handover.count_changes(before, after),
        "table_name",
        "n_before",
        "n_after",
        "n_added",
        "n_removed",
    )
    assert counts == [(name, 500, 502, 3, 1) for name in tables]
