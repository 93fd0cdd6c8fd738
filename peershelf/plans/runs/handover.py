"""Export a run's main results as five plain Parquet tables that downstream tools can read without this library."""

from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from peershelf.config import Rules, Schedule
from peershelf.functions import aliased_exprs
from peershelf.keys import TYPE_LINE_KEY
from peershelf.operators import labels, prediction
from peershelf.plans.advice.tables import ADVICE_LIST_COLUMNS, swap_table
from peershelf.plans.flow import ScoringPipeline, filter_periods, with_master_data
from peershelf.plans.training.tables import SCORING_COLUMNS, TRAINING_COLUMNS
from peershelf.session import run_concurrently
from peershelf.sources.publishing import PublishedPath

_TABLE_STORE_KEY = ["table_name", *TYPE_LINE_KEY, "store_id"]
_KEY_LIST_SCHEMA = (
    "store_type string, line_id string, store_id string, keys array<string>"
)


class HandoverExporter:
    """Exports tables to `<folder>/<table>`. Each holds only the latest run, and every file contains all columns."""

    def __init__(
        self, spark: SparkSession, folder: str, schedule: Schedule, rules: Rules
    ):
        self.spark, self.schedule = spark, schedule
        # Key columns that uniquely identify a row within a store and line.
        self._keys = {
            "training_set": ["item_id"],
            "peer_list": ["peer_id"],
            "scoring_set": ["item_id"],
            "swap_recommendations": [rules.shelf_column, "rank"],
            "recommendation_list": ["item_id"],
        }
        self._paths = {
            name: PublishedPath(spark, f"{folder}/{name}") for name in self._keys
        }
        if any(path.notes for path in self._paths.values()):
            raise ValueError(
                f"{folder} holds the working tables of runs; hand over into a folder of its own"
            )

    def exists(self) -> bool:
        return all(path.exists() for path in self._paths.values())

    def publish(self, run: ScoringPipeline) -> None:
        """Overwrite the tables with the results of `run`. All five are staged before any is swapped in."""
        chain, peers = run.chain, run.peers
        predictions_df = filter_periods(peers.predictions, self.schedule.score_period)
        scoring_df = prediction.with_carry_rates(predictions_df, peers.sales.rarity)
        tables = {
            "training_set": with_master_data(
                chain, labels.filter_trainable_stores(run.labelled)
            ).select(*TRAINING_COLUMNS),
            "peer_list": peers.list_of(self.schedule.train_period).drop("period_start"),
            "scoring_set": with_master_data(chain, scoring_df).select(*SCORING_COLUMNS),
            "swap_recommendations": swap_table(run.scored).drop("period_start"),
            "recommendation_list": with_master_data(chain, run.scored.advice).select(
                *ADVICE_LIST_COLUMNS
            ),
        }
        run_concurrently(
            self.spark,
            *(
                partial(df.write.parquet, self._paths[name].stage())
                for name, df in tables.items()
            ),
        )
        for path in self._paths.values():
            path.swap()

    def keys(self) -> DataFrame:
        """Read the row keys from the published files into one or more `keys` arrays per table, store and line."""

        def collect_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                *group_columns, key_column = batch.schema.names
                grouped = (
                    pa.table(batch)
                    .group_by(group_columns, use_threads=False)
                    .aggregate([(key_column, "list")])
                )
                yield from grouped.select(
                    [*group_columns, f"{key_column}_list"]
                ).rename_columns([*group_columns, "keys"]).to_batches()

        def read_table_keys(name: str, key_columns: list[str]) -> DataFrame:
            df = self.spark.read.parquet(self._paths[name].path)
            key_expr = (
                f"to_json(struct({', '.join(key_columns)}))"
                if len(key_columns) > 1
                else f"string({key_columns[0]})"
            )
            keys_df = df.selectExpr(
                *_TABLE_STORE_KEY[1:], f"{key_expr} AS key"
            ).mapInArrow(collect_keys, _KEY_LIST_SCHEMA)
            return keys_df.selectExpr(f"'{name}' AS table_name", "*")

        return reduce(
            DataFrame.union, map(read_table_keys, self._keys, self._keys.values())
        )


def count_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two `HandoverExporter.keys` snapshots, counting rows, added keys and removed keys per table and store.

    A store has at most one key per item or per store of its type, so its keys are few enough to compare as two sets.
    """
    snapshots_df = before.selectExpr("*", "false AS later").union(
        after.selectExpr("*", "true")
    )
    snapshot_filters = {"old": "NOT later", "new": "later"}
    array_exprs = {"n_before": "old", "n_after": "new"}
    array_exprs |= {
        "n_added": "array_except(new, old)",
        "n_removed": "array_except(old, new)",
    }
    return (
        snapshots_df.repartition(*_TABLE_STORE_KEY)
        .groupBy(*_TABLE_STORE_KEY)
        .agg(
            *aliased_exprs(
                **{
                    name: f"flatten(collect_list(keys) FILTER (WHERE {condition}))"
                    for name, condition in snapshot_filters.items()
                }
            )
        )
        .select(
            *_TABLE_STORE_KEY,
            *aliased_exprs(
                **{name: f"bigint(size({expr}))" for name, expr in array_exprs.items()}
            ),
        )
    )
