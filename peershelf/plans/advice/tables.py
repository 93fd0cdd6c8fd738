"""Writers for the recommendation tables and reports."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from peershelf.config import Rules
from peershelf.keys import PARTITION_COLUMNS, TYPE_LINE_KEY
from peershelf.operators import recommend
from peershelf.plans.flow import ITEM_KEY, Outputs, Shelves, with_master_data
from peershelf.session import run_concurrently
from peershelf.sources.reports import ReportTable
from peershelf.sources.scratch import materialize

ADVICE_LIST_COLUMNS = [
    *ITEM_KEY,
    "kind",
    "store_name",
    "line_name",
    "class_id",
    "class_name",
    "item_name",
    "pred_qty",
    "real_qty",
]


def get_swap_columns(rules: Rules) -> list[str]:
    """Return the columns shared by all swap outputs: shelf key, rank, and outgoing and incoming item details."""
    return [
        *(
            *TYPE_LINE_KEY,
            "store_id",
            rules.shelf_column,
            "rank",
            "out_item_id",
            "in_item_id",
        ),
        *(
            "out_real_qty",
            "out_pred_qty",
            "out_pred_profit",
            "in_pred_qty",
            "in_pred_profit",
        ),
    ]


def swap_table(shelves: Shelves) -> DataFrame:
    """Project the swaps to the `swaps` table schema."""
    return shelves.swaps.selectExpr(
        "period_start", *get_swap_columns(shelves.rules), "profit_up"
    )


def write_advice(shelves: Shelves, outputs: Outputs, run_number: int = 1) -> DataFrame:
    """Write `swaps`, then `recommendation_list` sorted by store and descending quantity and tagged with `run_number`.

    The `stock_window` extract has no store type column, so it is only written by chain-wide runs.
    """
    periods = [shelves.schedule.score_period]

    def write_recommendations() -> DataFrame:
        swaps = outputs.publish(swap_table(shelves), "swaps", periods)
        recommendations = with_master_data(
            shelves.chain, recommend.advice(swaps, shelves.best)
        )
        sorted_df = recommendations.selectExpr(
            "period_start", *ADVICE_LIST_COLUMNS, f"{run_number:d} AS run"
        ).orderBy(*PARTITION_COLUMNS, "store_id", desc("pred_qty"), "item_id")
        return outputs.publish(sorted_df, "recommendation_list", periods, gathered=True)

    if outputs.selection.scope:
        return write_recommendations()
    write_extract = partial(
        outputs.publish, shelves.stock_extract, "stock_window", periods
    )
    return run_concurrently(outputs.spark, write_recommendations, write_extract)[0]


def write_swap_report(shelves: Shelves, outputs: Outputs) -> DataFrame:
    """Overwrite the `reports/swaps` CSV report with quantity- and profit-based swaps, and read it back."""
    swaps_by_rule = {"quantity": shelves.swaps, "profit": shelves.profitable_swaps}
    tagged_swaps = (
        df.selectExpr(f"'{rule}' AS rule", *get_swap_columns(shelves.rules))
        for rule, df in swaps_by_rule.items()
    )
    all_swaps = materialize(reduce(DataFrame.union, tagged_swaps), "swaps")
    report = recommend.enrich_swaps(
        all_swaps, shelves.chain.stores, shelves.chain.items, shelves.rules
    )
    partition_columns = ["rule", *TYPE_LINE_KEY]
    table = ReportTable(
        outputs.spark, f"{outputs.folder}/reports/swaps", partition_columns
    )
    return table.replace(
        report.orderBy(*partition_columns, "position"), outputs.selection.scope
    )
