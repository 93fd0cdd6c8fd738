"""Entry points for scheduled jobs. Each job reuses the results of earlier runs in its output folder."""

from collections.abc import Collection
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from peershelf.config import (
    DEFAULT_RULES,
    DEFAULT_SCHEDULE,
    DEFAULT_SELECTION,
    Rules,
    Schedule,
    Selection,
)
from peershelf.operators.recommend import advice_changes
from peershelf.periods import next_period
from peershelf.plans.advice.queries import recommendation_list
from peershelf.plans.flow import ADVICE_TABLES, Chain, Outputs, ScoringPipeline
from peershelf.plans.runs.advice import AdviceRun
from peershelf.plans.runs.backfill import Backfill
from peershelf.plans.runs.half_month import HalfMonthRun
from peershelf.plans.runs.handover import HandoverExporter, count_changes
from peershelf.plans.scoring.queries import store_logit_fit
from peershelf.plans.scoring.tables import read_models
from peershelf.sources.scratch import materialize, resolve_output_folder


def half_month_run(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: Schedule = DEFAULT_SCHEDULE,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Run all pending stages from the sales mart to the recommendations, and summarise the output tables."""
    run = HalfMonthRun(
        spark, data_dir, resolve_output_folder(spark, output_dir), schedule, rules
    )
    run.advance()
    return run.summary()


def half_month_run_with_restart(
    spark: SparkSession,
    data_dir: str,
    *,
    stop_after: str = "training",
    schedule: Schedule = DEFAULT_SCHEDULE,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Simulate a restart: stop `half_month_run` after the `stop_after` stage, then resume from the tables in a new run."""
    folder = resolve_output_folder(spark, output_dir)
    HalfMonthRun(spark, data_dir, folder, schedule, rules).advance(until=stop_after)
    return half_month_run(
        spark, data_dir, schedule=schedule, rules=rules, output_dir=folder
    )


def stored_model_advice(
    spark: SparkSession,
    data_dir: str,
    *,
    models_dir: str | None = None,
    schedule: Schedule = Schedule(score_period=date(2021, 5, 1)),
    selection: Selection = DEFAULT_SELECTION,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Generate recommendations for the scoring period using the pretrained models in the output folder `models_dir`.

    Reads only that period's POS data. Returns every prediction, with its score and any recommendation if its
    store has a model. If `models_dir` is omitted, a separate run trains and writes the models first.
    """
    if models_dir is None:
        models_dir = resolve_output_folder(spark)
        period = schedule.train_period
        store_logit_fit(
            spark,
            data_dir,
            period=period,
            selection=selection,
            rules=rules,
            output_dir=models_dir,
        )
    models_df = read_models(
        Outputs(spark, models_dir, selection), schedule.train_period
    )
    run = AdviceRun(
        Chain(spark, data_dir, selection),
        Outputs(spark, output_dir, selection),
        schedule,
        rules,
    )
    run.prepare([schedule.score_period])
    run.advise(models_df)
    return run.verdicts()


def scoped_advice_rerun(
    spark: SparkSession,
    data_dir: str,
    *,
    selection: Selection = Selection(lines=("39",), store_types=("A1",)),
    run: int = 2,
    cutoff: date = date(2021, 5, 1),
    schedule: Schedule = DEFAULT_SCHEDULE,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Rerun preparation, training and recommendations for the selected lines and store types.

    Returns the full stored recommendation list. Results outside `selection` are unchanged, and `run` identifies
    the run that wrote each row. If no list exists yet, an initial run publishes one from POS data loaded before `cutoff`.
    """
    outputs = Outputs(spark, output_dir)
    if not outputs.is_whole("recommendation_list", schedule.score_period):
        AdviceRun(
            Chain(spark, data_dir).before(cutoff), outputs, schedule, rules
        ).from_sales()
    scoped_outputs = Outputs(spark, outputs.folder, selection)
    AdviceRun(
        Chain(spark, data_dir, selection), scoped_outputs, schedule, rules, run
    ).from_sales()
    return outputs.read("recommendation_list", schedule.score_period).drop(
        "period_start"
    )


def half_month_rollover(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: Schedule = DEFAULT_SCHEDULE,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Roll the run for `schedule` forward one half-month, and write the changes to each store's recommendations.

    Only the new period is prepared. Its sales label the previous period's stored predictions, which are used to train
    the new models. The previous period's recommendation list is created first if missing, but never overwritten.
    """
    chain = Chain(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    period = schedule.score_period
    if str(period) not in outputs.table("recommendation_list").marks:
        recommendation_list(
            spark, data_dir, schedule=schedule, rules=rules, output_dir=outputs.folder
        )
    elif not all(
        outputs.is_whole(name, period) for name in ("item_idf", "item_predictions")
    ):
        AdviceRun(chain, outputs, schedule, rules).prepare([period])
    new_period = next_period(period)
    run = AdviceRun(
        chain,
        outputs,
        replace(schedule, train_period=period, score_period=new_period),
        rules,
    )
    run.prepare([new_period])
    changes_df = advice_changes(
        outputs.read("recommendation_list", period), run.train_and_advise()
    )
    dated_changes_df = changes_df.selectExpr(
        f"DATE '{new_period}' AS period_start", "*"
    )
    return outputs.publish(dated_changes_df, "advice_changes", [new_period]).drop(
        "period_start"
    )


def run_handover(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = date(2021, 5, 1),
    schedule: Schedule = DEFAULT_SCHEDULE,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the training set, peers, scoring set, swaps and recommendations as plain Parquet tables with fixed names.

    Each table overwrites its previous export. Returns per-store change counts computed from the published files.
    If no export exists yet, an initial run creates one from POS data loaded before `cutoff`.
    """
    exporter = HandoverExporter(
        spark, resolve_output_folder(spark, output_dir), schedule, rules
    )
    if not exporter.exists():
        exporter.publish(
            ScoringPipeline(
                spark, data_dir, schedule, rules, ADVICE_TABLES, cutoff=cutoff
            )
        )
    previous_keys_df = materialize(exporter.keys(), "handed_over")
    exporter.publish(ScoringPipeline(spark, data_dir, schedule, rules, ADVICE_TABLES))
    return count_changes(previous_keys_df, exporter.keys())


def period_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    redo: Collection[date] = (),
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill predictions and peer lists for every pending half-month, and report thresholds and coverage.

    Periods in `redo` are reprocessed even if already complete, for example to pick up late-arriving sales.
    """
    backfill = Backfill(
        spark, data_dir, resolve_output_folder(spark, output_dir), rules
    )
    if redo:
        backfill.prepare(list(redo))
    backfill.advance()
    return backfill.report.read()


def period_backfill_with_restart(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Simulate a restart: stop `period_backfill` after its first period, then resume in a new run."""
    folder = resolve_output_folder(spark, output_dir)
    Backfill(spark, data_dir, folder, rules).advance(n_periods=1)
    return period_backfill(spark, data_dir, rules=rules, output_dir=folder)
