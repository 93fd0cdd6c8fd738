"""Recommendation runs that persist every stage's output to support partial reruns and incremental runs."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from peershelf.config import Rules, Schedule
from peershelf.keys import STORE_KEY, STORE_ITEM_KEY
from peershelf.operators.joins import sort_merge_join
from peershelf.periods import next_period
from peershelf.plans.advice.tables import write_advice
from peershelf.plans.flow import (
    ADVICE_TABLES,
    ITEM_KEY,
    Chain,
    Outputs,
    SalesPipeline,
    Shelves,
)
from peershelf.plans.scoring.tables import write_models, write_scores
from peershelf.plans.training.tables import (
    write_preparation_tables,
    write_scoring_set,
    write_training_set,
)
from peershelf.session import run_concurrently


@dataclass(frozen=True)
class AdviceRun:
    """A single recommendation run that writes to an output folder.

    The recommendation list is written last, so an interrupted run leaves the previous list readable.
    """

    chain: Chain
    outputs: Outputs
    schedule: Schedule
    rules: Rules
    number: int = 1

    def __post_init__(self):
        self.chain.check(*ADVICE_TABLES)

    def from_sales(self) -> DataFrame:
        """Prepare the training and scoring periods, train the models and generate recommendations."""
        train_period = self.schedule.train_period
        score_period = self.schedule.score_period
        self.prepare([train_period, score_period], [next_period(train_period)])
        return self.train_and_advise()

    def prepare(
        self, periods: Sequence[date], label_periods: Sequence[date] = ()
    ) -> None:
        """Write predictions for `periods`, and cleaned sales for both `periods` and `label_periods`."""
        write_preparation_tables(
            SalesPipeline(self.chain, [*periods, *label_periods], self.rules),
            self.outputs,
            periods,
        )

    def train_and_advise(self) -> DataFrame:
        """Write the training set, scoring set, models and recommendations from stored predictions and cleaned sales."""
        training_df, _ = run_concurrently(
            self.chain.spark,
            lambda: write_training_set(
                self.chain, self.outputs, self.schedule.train_period, self.rules
            ),
            lambda: write_scoring_set(
                self.chain, self.outputs, self.schedule.score_period
            ),
        )
        return self.advise(
            write_models(training_df, self.outputs, self.schedule.train_period)
        )

    def advise(self, models: DataFrame) -> DataFrame:
        """Score stored predictions with `models`, write the scores, swaps and recommendation list, and return the list."""
        scores_df = write_scores(
            self._stored("item_predictions"),
            models,
            self.outputs,
            self.schedule.score_period,
        )
        return write_advice(
            Shelves(self.chain, scores_df, self.schedule, self.rules),
            self.outputs,
            self.number,
        )

    def verdicts(self) -> DataFrame:
        """Return every stored prediction with its score, recommendation kind and replaced item, each null if absent."""
        model_period_expr = f"DATE '{self.schedule.train_period}' AS model_period"
        result_df = self._stored("item_predictions").select(
            *STORE_ITEM_KEY, "pred_qty", "real_qty"
        )
        for right_df in (
            self._stored("store_scores").selectExpr(
                *STORE_ITEM_KEY, model_period_expr, "probability", "predicted"
            ),
            self._stored("recommendation_list").select(*STORE_ITEM_KEY, "kind"),
            self._stored("swaps").selectExpr(
                *STORE_KEY, "in_item_id AS item_id", "out_item_id"
            ),
        ):
            result_df = sort_merge_join(result_df, right_df, STORE_ITEM_KEY, "left")
        return result_df.select(
            *ITEM_KEY,
            "model_period",
            "pred_qty",
            "real_qty",
            "probability",
            "predicted",
            "kind",
            "out_item_id",
        )

    def _stored(self, name: str) -> DataFrame:
        return self.outputs.read(name, self.schedule.score_period)
