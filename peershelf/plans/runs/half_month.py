"""End-to-end pipeline for one half-month period, with progress checkpointed after each stage."""

import json
import logging
from dataclasses import asdict
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from peershelf.config import DEFAULT_RULES, DEFAULT_SCHEDULE, Rules, Schedule
from peershelf.functions import aliased_exprs
from peershelf.keys import TYPE_LINE_KEY
from peershelf.periods import next_period
from peershelf.plans.advice.tables import write_advice
from peershelf.plans.flow import (
    ADVICE_TABLES,
    Chain,
    Outputs,
    Shelves,
    StoredSalesPipeline,
)
from peershelf.plans.mart.stored import StoredMart
from peershelf.plans.scoring.tables import write_models, write_scores
from peershelf.plans.training.tables import (
    write_preparation_tables,
    write_scoring_set,
    write_training_set,
)
from peershelf.sources.publishing import PublishedPath

log = logging.getLogger(__name__)


class HalfMonthRun:
    """A resumable pipeline run. Stages exchange data only through tables, so a new process can resume at any stage."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str,
        schedule: Schedule = DEFAULT_SCHEDULE,
        rules: Rules = DEFAULT_RULES,
    ):
        self.chain = Chain(spark, data_dir)
        self.chain.check(*ADVICE_TABLES)
        self.outputs = Outputs(spark, output_dir)
        self.schedule, self.rules = schedule, rules
        self.train = schedule.train_period
        self.score = schedule.score_period
        self.periods = sorted({self.train, next_period(self.train), self.score})
        self.stages = {
            "mart": self._mart,
            "preparation": self._preparation,
            "training": lambda: write_training_set(
                self.chain, self.outputs, self.train, rules
            ),
            "scoring": lambda: write_scoring_set(self.chain, self.outputs, self.score),
            "models": self._models,
            "advice": self._advice,
        }
        self._parameters = json.dumps(
            {"input": data_dir, **asdict(schedule), **asdict(rules)}, default=str
        )
        self._progress = PublishedPath(
            spark, f"{self.outputs.folder}/_runs/{self.score}"
        )

    @property
    def finished(self) -> list[str]:
        """The stages completed with the current parameters."""
        checkpoint = self._progress.notes
        return (
            checkpoint["finished"]
            if checkpoint.get("parameters") == self._parameters
            else []
        )

    def advance(self, until: str | None = None) -> None:
        """Run pending stages up to and including `until`. A stage is marked complete only after its last write."""
        if until not in (None, *self.stages):
            raise ValueError(f"the stages are {list(self.stages)}, got {until!r}")
        if self._progress.notes and not self.finished:
            self._record([])
        for name, stage in self.stages.items():
            if name not in self.finished:
                log.info("running stage %s for %s", name, self.score)
                stage()
                self._record([*self.finished, name])
            if name == until:
                break

    def summary(self) -> DataFrame:
        """Return the selected thresholds and output table row counts for each store type and line with sales."""
        read = self.outputs.read
        recommendations_df = read("recommendation_list", self.score)
        metrics = {
            "n_mart_rows": (read("sales_mart", self.train, self.score), "count(*)"),
            "train_threshold": (read("threshold_choice", self.train), "max(threshold)"),
            "score_threshold": (read("threshold_choice", self.score), "max(threshold)"),
            "n_training_rows": (read("training_set", self.train), "count(*)"),
            "n_models": (read("store_models", self.train), "count(*)"),
            "n_scored": (read("store_scores", self.score), "count(*)"),
            "n_swaps": (read("swaps", self.score), "count(*)"),
            "n_best": (recommendations_df.filter("kind = 'keep'"), "count(*)"),
        }
        metric_dfs = (
            df.groupBy(*TYPE_LINE_KEY).agg(*aliased_exprs(**{name: expr}))
            for name, (df, expr) in metrics.items()
        )
        union_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
        )
        agg_exprs = {
            name: (
                f"coalesce(max({name}), 0)" if name.startswith("n_") else f"max({name})"
            )
            for name in metrics
        }
        return (
            union_df.groupBy(*TYPE_LINE_KEY)
            .agg(*aliased_exprs(**agg_exprs))
            .filter("n_mart_rows > 0")
        )

    def _record(self, finished: list[str]) -> None:
        self._progress.stage()
        self._progress.swap(
            [], [], {"parameters": self._parameters, "finished": finished}
        )

    def _mart(self) -> None:
        StoredMart(self.chain, self.outputs).build(self.periods)

    def _preparation(self) -> None:
        sales = StoredSalesPipeline(
            self.chain,
            self.outputs.read("sales_mart", *self.periods),
            self.periods,
            self.rules,
        )
        write_preparation_tables(sales, self.outputs, [self.train, self.score])

    def _models(self) -> None:
        models_df = write_models(
            self.outputs.read("training_set", self.train), self.outputs, self.train
        )
        write_scores(
            self.outputs.read("scoring_set", self.score),
            models_df,
            self.outputs,
            self.score,
        )

    def _advice(self) -> None:
        scores_df = self.outputs.read("store_scores", self.score)
        write_advice(
            Shelves(self.chain, scores_df, self.schedule, self.rules), self.outputs
        )
