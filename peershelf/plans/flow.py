"""Pipelines that compose the operators, from warehouse inputs to assortment recommendations.

    Chain -> SalesPipeline -> Peers -> ScoringPipeline -> Shelves

Each class exposes its results as lazy DataFrames that are built on first access. Results with multiple
consumers are materialized to shared storage once. Periods, store types and product lines are key columns rather
than loop variables, so a single job processes all of them.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date
from functools import cached_property, partial
from typing import Self

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from peershelf.config import (
    DEFAULT_RULES,
    DEFAULT_SCHEDULE,
    DEFAULT_SELECTION,
    Rules,
    Schedule,
    Selection,
)
from peershelf.functions import aliased_exprs
from peershelf.functions.calendar import in_periods
from peershelf.keys import (
    GROUP_KEY,
    PARTITION_COLUMNS,
    STORE_KEY,
    STORE_ITEM_KEY,
    STORE_LINE_KEY,
)
from peershelf.models import logistic
from peershelf.operators import (
    cleaning,
    labels,
    mart,
    masterdata,
    prediction,
    profiles,
    recommend,
    similarity,
    stock,
    tfidf,
)
from peershelf.operators.joins import lookup_join, sort_merge_join
from peershelf.operators.skew import colocate
from peershelf.operators.tiles import Tiling, store_vectors
from peershelf.periods import validate_period, next_period, period_end
from peershelf.session import short_scans, run_concurrently
from peershelf.sources.scratch import materialize, resolve_output_folder
from peershelf.sources.table import Table
from peershelf.sources.warehouse import Warehouse
from peershelf.tuning import repartition_if_large, limit, spread, get_task_count

MART_TABLES = ("pos_lines", "pos_headers", "store_types", "item_catalog")
PREPARATION_TABLES = (*MART_TABLES, "store_history", "set_components", "promotions")
ADVICE_TABLES = (
    *PREPARATION_TABLES,
    "stock_days",
    "item_detail",
    "item_status",
    "target_items",
)

# Leading columns of single-period results, and the prediction value columns.
ITEM_KEY = ["store_type", "line_id", "store_id", "item_id"]
PREDICTION_COLUMNS = ["pred_tfidf", "pred_qty", "carried", "real_tfidf", "real_qty"]

# Top-seller model settings. The penalty only keeps the optimum finite and unique when the labels are separable.
TOP_SELLER_FEATURES = {"b_tfidf": "pred_tfidf", "b_qty": "pred_qty"}
TOP_SELLER_PENALTY = 1e-6


def filter_periods(rows: DataFrame, *periods: date) -> DataFrame:
    """Filter `rows` to the given periods."""
    return rows.filter(in_periods("period_start", periods))


class Outputs:
    """The output directory, with one `Table` per result. Without a directory, results last until the application ends.

    Reads and writes are restricted to the product lines and store types in `selection`.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        selection: Selection = DEFAULT_SELECTION,
    ):
        self.spark = spark
        self.folder = resolve_output_folder(spark, output_dir)
        self.selection = selection

    def table(
        self, name: str, partition_by: Sequence[str] = ("period_start",)
    ) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", partition_by)

    def publish(
        self,
        rows: DataFrame,
        name: str,
        periods: Collection[date] | None,
        gathered: bool = False,
    ) -> DataFrame:
        """Overwrite `periods` (None for all) of a table with `rows` and return the written rows.

        The table is partitioned by period, product line and store type. Unless `gathered` says the rows are already
        clustered by those columns, they are repartitioned first to limit the number of files per partition.
        """
        table = self.table(
            name, [key for key in PARTITION_COLUMNS if key in rows.columns]
        )
        scope = self.selection.scope
        complete_by_period = {
            str(period): not scope or table.marks.get(str(period), False)
            for period in periods or ()
        }
        if not gathered:
            # Only store-level results can make a partition large enough to need splitting.
            partition_cols = table.partition_by
            rows = (
                rows.hint("rebalance", *partition_cols)
                if "store_id" in rows.columns
                else spread(rows, *partition_cols)
            )
        return table.replace(
            rows, {"period_start": periods, **scope}, complete_by_period
        )

    def is_whole(self, name: str, period: date) -> bool:
        """Return whether a period of a table has been published for the entire chain, even if it is empty."""
        return self.table(name).marks.get(str(period), False)

    def publish_all(
        self, tables: Mapping[str, DataFrame], periods: Collection[date]
    ) -> dict[str, DataFrame]:
        """Publish multiple tables concurrently."""
        writes = (
            partial(self.publish, df, name, periods) for name, df in tables.items()
        )
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def read(self, name: str, *periods: date) -> DataFrame:
        """Read the given periods of a table, or all periods if none are given."""
        return self.table(name).read(
            {"period_start": periods or None, **self.selection.scope}
        )


class Chain(Warehouse):
    """The retail chain's warehouse tables and cleaned master data.

    Only the product lines and store types in `selection` are processed.
    """

    def __init__(
        self, spark: SparkSession, folder: str, selection: Selection = DEFAULT_SELECTION
    ):
        super().__init__(spark, folder)
        self.selection = selection
        self._cutoff: date | None = None

    def before(self, cutoff: date | None) -> "Chain":
        """Return a point-in-time view of the same input files, with only the POS data loaded before the `cutoff` date."""
        snapshot = Chain(self.spark, self.folder, self.selection)
        snapshot._opened, snapshot._paths, snapshot._cutoff = (
            self._opened,
            self._paths,
            cutoff,
        )
        return snapshot

    def read(self, table: str) -> DataFrame:
        return self.as_loaded(super().read(table))

    def as_loaded(self, rows: DataFrame) -> DataFrame:
        """Filter to rows loaded before the cutoff. A no-op if there is no cutoff or no `loaded_at` column."""
        if self._cutoff and "loaded_at" in rows.columns:
            return rows.filter(f"loaded_at < TIMESTAMP_NTZ '{self._cutoff}'")
        return rows

    def of_selected_lines(self, sales_df: DataFrame) -> DataFrame:
        """Filter sales to the selected product lines ahead of any shuffle."""
        if self.selection.lines is None:
            return sales_df
        return sales_df.join(
            self.items.filter(col("line_id").isin(*self.selection.lines)),
            "item_id",
            "left_semi",
        )

    @cached_property
    def items(self) -> DataFrame:
        return masterdata.item_master(self.read("item_catalog"))

    @cached_property
    def stores(self) -> DataFrame:
        return masterdata.get_current_stores(self.read("store_history"))

    @cached_property
    def types(self) -> DataFrame:
        """The selected store type assignments. Sales without an assignment are excluded from all groups."""
        assignments_df = masterdata.get_store_type_assignments(self.read("store_types"))
        for column, values in self.selection.scope.items():
            assignments_df = assignments_df.filter(col(column).isin(*values))
        return assignments_df

    @cached_property
    def recipes(self) -> DataFrame:
        return masterdata.get_set_components(self.read("set_components"))

    @cached_property
    def promotions(self) -> DataFrame:
        return masterdata.build_promo_calendar(self.read("promotions"))

    @cached_property
    def prices(self) -> DataFrame:
        return masterdata.current_prices(self.read("item_detail"))

    @cached_property
    def statuses(self) -> DataFrame:
        return masterdata.get_current_statuses(self.read("item_status"))

    @cached_property
    def reserved(self) -> DataFrame:
        return masterdata.get_reserved_items(self.read("target_items"), self.items)

    def open_after(self, period: date) -> DataFrame:
        """Join `types` to the current records of the stores known to remain open after `period`."""
        open_stores_df = self.stores.filter(
            f"close_date IS NULL OR close_date > DATE '{period_end(period)}'"
        )
        return self.types.join(open_stores_df, "store_id")

    def barred(self, period: date) -> DataFrame:
        """Return the items excluded from recommendations: those new in `period` or reserved for special markets."""
        new_items_df = masterdata.flag_new_items(self.statuses, period).filter("is_new")
        return new_items_df.select("item_id").union(self.reserved.select("item_id"))


class SalesPipeline:
    """Sales preparation for the given periods (None for all), from POS lines to item TF-IDF weights."""

    tables = PREPARATION_TABLES

    def __init__(
        self,
        chain: Chain,
        periods: Collection[date] | None = None,
        rules: Rules = DEFAULT_RULES,
    ):
        self.chain = chain
        self.periods = (
            None
            if periods is None
            else sorted({validate_period(period) for period in periods})
        )
        self.rules = rules

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        periods: Collection[date] | None = None,
        rules: Rules = DEFAULT_RULES,
        selection: Selection = DEFAULT_SELECTION,
    ) -> Self:
        """Create a pipeline from an input directory and validate the schemas of its input tables."""
        pipeline = cls(Chain(spark, data_dir, selection), periods, rules)
        pipeline.chain.check(*cls.tables)
        return pipeline

    @cached_property
    def lines(self) -> DataFrame:
        pos_lines_df = self.chain.read("pos_lines").filter(
            in_periods("oper_date", self.periods)
        )
        return self.chain.of_selected_lines(mart.filter_completed_sales(pos_lines_df))

    @cached_property
    def n_source_rows(self) -> int:
        """The input row count for `sold`, used to size its shuffles."""
        return (
            self.chain.read("pos_lines")
            .filter(in_periods("oper_date", self.periods))
            .count()
        )

    @cached_property
    def sold(self) -> DataFrame:
        """Quantity and amount per receipt and item."""
        return mart.aggregate_receipt_items(
            self.lines, get_task_count(self.chain.spark, self.n_source_rows)
        )

    @cached_property
    def days(self) -> DataFrame:
        return mart.operating_days(
            self.chain.read("pos_headers").filter(in_periods("oper_date", self.periods))
        )

    @cached_property
    def item_profiles(self) -> DataFrame:
        chain = self.chain
        components_df = (
            chain.recipes if self.rules.expand_sets else chain.recipes.filter("false")
        )
        return profiles.item_profiles(
            chain.items, chain.promotions, components_df, self.rules.discount_first
        )

    @cached_property
    def store_profiles(self) -> DataFrame:
        return profiles.store_profiles(self.chain.types, self.days, self.chain.stores)

    def resolve(self, enriched_df: DataFrame) -> DataFrame:
        """Tag promotions and expand sets into their components."""
        return cleaning.expand_sets(
            cleaning.with_promo(enriched_df), self.rules.split_set_amount
        )

    def prepare(self, sales_df: DataFrame, colocated: bool = False) -> DataFrame:
        """Join sales (store, period, item, quantity, amount) to the profiles to assign groups, then apply `resolve`."""
        return self.resolve(
            profiles.join_profiles(
                sales_df, self.item_profiles, self.store_profiles, colocated
            )
        )

    @cached_property
    def receipts(self) -> DataFrame:
        """The prepared rows at receipt level."""
        return self.prepare(self.sold).selectExpr("*", "1 AS n")

    @cached_property
    def tally(self) -> tuple[DataFrame, bool]:
        """The prepared rows with identical rows collapsed into counts, and whether they are colocated by store."""
        counts_df, colocated = colocate(
            cleaning.tally(self.sold), ["store_id"], self.n_source_rows
        )
        return self.prepare(counts_df, colocated), colocated

    def flag(self, rows: DataFrame, colocated: bool = False) -> DataFrame:
        """Flag outliers in the prepared rows."""
        return cleaning.flag_outliers(
            cleaning.with_moments(rows, colocated), self.rules
        )

    @cached_property
    def totals(self) -> DataFrame:
        """Sales totals, with one row per store and item sold."""
        return cleaning.item_totals(self.flag(*self.tally))

    @cached_property
    def frequencies(self) -> DataFrame:
        """`totals` with term frequencies, materialized so that downstream steps do not rescan the POS lines."""
        frequencies_df = tfidf.compute_term_frequencies(self.totals)
        with short_scans(self.chain.spark):
            return materialize(frequencies_df, "item_totals")

    @cached_property
    def item_daily(self) -> DataFrame:
        return cleaning.get_cleaned_sales(self.frequencies)

    @cached_property
    def rarity(self) -> DataFrame:
        idf_df = tfidf.flag_terms(
            tfidf.compute_item_idf(self.frequencies), self.chain.items, self.rules
        )
        return materialize(idf_df, "rarity")

    @cached_property
    def weighed(self) -> DataFrame:
        return tfidf.compute_tfidf(self.frequencies, self.rarity)

    @cached_property
    def weights(self) -> DataFrame:
        """The items that each store carries, with their TF-IDF weights."""
        return self.weighed.filter("tfidf IS NOT NULL")


class StoredSalesPipeline(SalesPipeline):
    """A `SalesPipeline` that reads from a stored mart instead of the POS lines."""

    def __init__(
        self,
        chain: Chain,
        mart_df: DataFrame,
        periods: Collection[date],
        rules: Rules = DEFAULT_RULES,
    ):
        super().__init__(chain, periods, rules)
        self._mart = filter_periods(mart_df, *periods)

    def prepare(self, sales_df: DataFrame, colocated: bool = False) -> DataFrame:
        regions_df = spread(self.chain.stores.selectExpr("store_id", "region_id"))
        with_region_df = (
            sales_df.join(regions_df, "store_id", "left")
            if colocated
            else lookup_join(sales_df, regions_df, ["store_id"], "left")
        )
        return self.resolve(
            lookup_join(
                with_region_df, self.item_profiles.drop("line_id"), ["item_id"], "left"
            )
        )

    @cached_property
    def n_source_rows(self) -> int:
        return self._mart.count()

    @cached_property
    def sold(self) -> DataFrame:
        return self._mart.drop("daily_qty", "daily_amt")


class CappedSalesPipeline(SalesPipeline):
    """Alternative preparation that leaves sets unexpanded, matches promotions from any month and caps large purchases."""

    tables = (*MART_TABLES, "promotions")

    @cached_property
    def item_profiles(self) -> DataFrame:
        return profiles.item_profiles(self.chain.items, self.chain.promotions)

    @cached_property
    def store_profiles(self) -> DataFrame:
        return profiles.store_profiles(self.chain.types, self.days)

    def resolve(self, enriched_df: DataFrame) -> DataFrame:
        return cleaning.with_promo(enriched_df, any_month=True)

    def flag(self, rows: DataFrame, colocated: bool = False) -> DataFrame:
        return cleaning.flag_outliers_capped(
            cleaning.with_moments(rows, colocated), self.rules
        )

    @cached_property
    def totals(self) -> DataFrame:
        """Sales totals, with one row per store, item and promotion."""
        return cleaning.promo_totals(self.flag(*self.tally))


class Peers:
    """Similar stores and peer-based predictions for a subset of the periods in `sales`.

    `keep(rows, name)` persists the chosen thresholds and the predictions; jobs pass a callback that publishes them.
    """

    def __init__(
        self,
        sales: SalesPipeline,
        periods: Collection[date],
        keep: Callable[[DataFrame, str], DataFrame] = materialize,
    ):
        self.sales = sales
        self.chain = sales.chain
        self.rules = sales.rules
        self.periods = periods
        self._keep = keep

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        periods: Sequence[date],
        rules: Rules = DEFAULT_RULES,
        outcomes: bool = False,
    ) -> "Peers":
        """Create a pipeline from an input directory. With `outcomes`, also clean the sales of each following period."""
        outcome_periods = [next_period(period) for period in periods if outcomes]
        return cls(
            SalesPipeline.open(spark, data_dir, [*periods, *outcome_periods], rules),
            periods,
        )

    @cached_property
    def fresh_vectors(self) -> DataFrame:
        """Unmaterialized store vectors for a single consumer. Use `vectors` for multiple consumers."""
        return store_vectors(filter_periods(self.sales.weighed, *self.periods))

    @cached_property
    def vectors(self) -> DataFrame:
        vectors_df = self.fresh_vectors
        with short_scans(self.chain.spark):
            return materialize(vectors_df, "store_vectors")

    @cached_property
    def _sizes(self) -> list[Row]:
        """Per period, the count of ordered within-group store pairs and rough upper bounds on predictions and tile sums."""
        max_stores, max_cells = (
            limit(self.chain.spark, name) for name in ("blockStores", "blockCells")
        )
        n_blocks_expr = f"ceil(greatest(n_total / {max_stores}, n_cells / {max_cells}))"
        groups_df = self.sales.rarity.groupBy(*GROUP_KEY, "n_total", "n_cells").agg(
            *aliased_exprs(n_items="count(*)")
        )
        size_exprs = aliased_exprs(
            n_pairs="sum(n_total * n_total)",
            n_predictions="sum(n_total * n_items)",
            n_sums=f"sum(n_total * n_items * {n_blocks_expr})",
        )
        return groups_df.groupBy("period_start").agg(*size_exprs).collect()

    def _size(self, name: str, periods: Collection[date]) -> int:
        return sum(
            sizes[name] for sizes in self._sizes if sizes.period_start in periods
        )

    @property
    def n_tasks(self) -> int:
        """The task count for a step with at most one row per store and item in each group."""
        return get_task_count(
            self.chain.spark, self._size("n_predictions", self.periods)
        )

    def _tiling(self, periods: Collection[date], bound: str) -> Tiling:
        """Return a tiling for `periods`, sized to keep the pairs per task near the limit named by `bound`."""
        spark = self.chain.spark
        n_pairs = self._size("n_pairs", periods)
        n_sums = self._size("n_sums", periods)
        return Tiling(
            n_tasks=n_pairs // limit(spark, bound) + 1,
            n_sum_tasks=get_task_count(spark, n_sums),
        )

    @cached_property
    def errors(self) -> DataFrame:
        tiling = self._tiling(self.periods, "summedPairs")
        return prediction.compute_threshold_errors(
            prediction.sweep_thresholds(
                self.vectors, self.rules, carried_only=True, tiling=tiling
            )
        )

    @cached_property
    def thresholds(self) -> DataFrame:
        return self._keep(prediction.choose_thresholds(self.errors), "threshold_choice")

    @cached_property
    def tuned_vectors(self) -> DataFrame:
        """The store vectors joined to their group's chosen `threshold`."""
        return lookup_join(
            self.vectors, self.thresholds.selectExpr(*GROUP_KEY, "threshold"), GROUP_KEY
        )

    def list_of(self, *periods: date) -> DataFrame:
        """Return the peer lists for `periods`, clustered by group. Peer counts are reused from the predictions."""
        peer_counts_df = (
            filter_periods(self.predictions, *periods)
            .select(*STORE_KEY, "n_peers")
            .distinct()
        )
        vectors_df = filter_periods(self.tuned_vectors, *periods)
        tiling = self._tiling(periods, "listedPairs")
        return similarity.list_peers(
            vectors_df, peer_counts_df, self.chain.stores, self.rules, tiling
        )

    @cached_property
    def fresh_predictions(self) -> DataFrame:
        """Unmaterialized predictions for stores with enough peers. Use `predictions` for multiple consumers."""
        tiling = self._tiling(self.periods, "summedPairs")
        return prediction.predict(self.tuned_vectors, self.rules, tiling).filter(
            f"n_peers >= {self.rules.min_peers}"
        )

    @cached_property
    def predictions(self) -> DataFrame:
        return self._keep(self.fresh_predictions, "item_predictions")


def with_master_data(chain: Chain, rows: DataFrame) -> DataFrame:
    """Enrich rows with store and item attributes. Lookups whose columns are unused add no cost."""
    return prediction.with_store_and_item_attributes(rows, chain.stores, chain.items)


def with_labels(
    chain: Chain,
    predictions_df: DataFrame,
    item_daily_df: DataFrame,
    periods: Sequence[date],
    rules: Rules,
    n_tasks: int = 1,
) -> DataFrame:
    """Label the predictions for each of `periods` using the following period's cleaned sales."""
    outcomes_df = labels.label_top_sellers(
        filter_periods(item_daily_df, *map(next_period, periods)),
        rules.top_share,
        n_tasks,
    )
    return labels.attach_labels(
        filter_periods(predictions_df, *periods), outcomes_df, chain.stores, n_tasks
    )


def fit_store_models(labelled_df: DataFrame, n_tasks: int = 1) -> DataFrame:
    """Fit a top-seller model for each store that has both label classes."""
    keys = [*GROUP_KEY, "store_id"]
    return logistic.fit_small_groups(
        labelled_df, keys, TOP_SELLER_FEATURES, "label", TOP_SELLER_PENALTY, n_tasks
    )


def apply_store_models(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Score the rows of the stores that have a model."""
    return logistic.score(rows, models, STORE_LINE_KEY, TOP_SELLER_FEATURES)


class ScoringPipeline:
    """Pipeline that prepares a schedule's training and scoring periods in one pass.

    The schemas of `tables` are validated up front. With `outcomes`, the period after the scoring period is also cleaned.
    With `cutoff`, only POS data loaded before that date is used.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        schedule: Schedule = DEFAULT_SCHEDULE,
        rules: Rules = DEFAULT_RULES,
        tables: Sequence[str] = PREPARATION_TABLES,
        outcomes: bool = False,
        selection: Selection = DEFAULT_SELECTION,
        cutoff: date | None = None,
    ):
        periods = [schedule.train_period, schedule.score_period]
        outcome_periods = [
            next_period(period) for period in (periods if outcomes else periods[:1])
        ]
        self.chain = Chain(spark, data_dir, selection).before(cutoff)
        self.chain.check(*tables)
        self.peers = Peers(
            SalesPipeline(self.chain, [*periods, *outcome_periods], rules), periods
        )
        self.schedule = schedule
        self.rules = rules

    @cached_property
    def labelled(self) -> DataFrame:
        peers = self.peers
        periods = [self.schedule.train_period]
        return with_labels(
            self.chain,
            peers.predictions,
            peers.sales.item_daily,
            periods,
            self.rules,
            peers.n_tasks,
        )

    @cached_property
    def unlabelled(self) -> DataFrame:
        return filter_periods(
            self.peers.predictions, self.schedule.score_period
        ).selectExpr(*STORE_ITEM_KEY, *PREDICTION_COLUMNS)

    @cached_property
    def outcomes(self) -> DataFrame:
        """The top-seller labels for the period after the scoring period."""
        sales_df = filter_periods(
            self.peers.sales.item_daily, next_period(self.schedule.score_period)
        )
        return labels.label_top_sellers(
            sales_df, self.rules.top_share, self.peers.n_tasks
        )

    @cached_property
    def modelled_stores(self) -> DataFrame:
        return (
            labels.summarize_label_balance(self.labelled)
            .filter("mixed")
            .select(*STORE_LINE_KEY)
        )

    @cached_property
    def scorable(self) -> "Shelves":
        """Unscored `Shelves` for the stores eligible for a model, for results that do not need model scores."""
        scorable_df = self.unlabelled.join(
            self.modelled_stores, STORE_LINE_KEY, "left_semi"
        )
        return Shelves(
            self.chain, scorable_df, self.schedule, self.rules, self.peers.n_tasks
        )

    @cached_property
    def scored(self) -> "Shelves":
        models_df = fit_store_models(self.labelled, self.peers.n_tasks)
        scores_df = materialize(
            apply_store_models(self.unlabelled, models_df), "scores"
        )
        return Shelves(
            self.chain, scores_df, self.schedule, self.rules, self.peers.n_tasks
        )


class Shelves:
    """Assortment recommendations from the scoring period's `rows`. `candidates` and `best` require scored rows.

    Steps that sort all carried rows distribute them across `n_tasks` tasks.
    """

    def __init__(
        self,
        chain: Chain,
        rows: DataFrame,
        schedule: Schedule,
        rules: Rules,
        n_tasks: int = 1,
    ):
        self.chain = chain
        self.rows = with_master_data(chain, rows)
        self.schedule = schedule
        self.rules = rules
        self.n_tasks = n_tasks

    @cached_property
    def movements(self) -> DataFrame:
        return stock.movements(
            self.chain.read("stock_days"),
            self.schedule.stock_from,
            self.schedule.stock_to,
        )

    @cached_property
    def stock_extract(self) -> DataFrame:
        """Stock movements for the scored stores and items, with `period_start` set to the scoring period."""
        extract_df = sort_merge_join(
            self.movements,
            self.rows.select(*stock.STOCK_KEY),
            stock.STOCK_KEY,
            "left_semi",
        )
        return extract_df.selectExpr(
            f"DATE '{self.schedule.score_period}' AS period_start", "*"
        )

    @cached_property
    def carry_rates(self) -> DataFrame:
        active_counts_df = stock.count_active_stores(
            self.chain.read("pos_headers"), self.chain.types, self.schedule.score_period
        )
        return stock.carry_rates(
            self.rows, self.movements, active_counts_df, self.n_tasks
        )

    @cached_property
    def candidates(self) -> DataFrame:
        excluded_items_df = self.chain.barred(self.schedule.score_period)
        return recommend.rank_candidates(
            self.rows,
            self.chain.prices,
            self.carry_rates,
            excluded_items_df,
            self.rules,
        )

    @cached_property
    def weakest(self) -> DataFrame:
        return recommend.rank_weakest_items(
            repartition_if_large(self.rows, *STORE_KEY, n_tasks=self.n_tasks),
            self.chain.prices,
            self.rules,
        )

    @cached_property
    def swaps(self) -> DataFrame:
        return recommend.pair_swaps(self.weakest, self.candidates, self.rules)

    @cached_property
    def profitable_swaps(self) -> DataFrame:
        weakest_df = stock.with_sell_through(self.weakest, self.movements)
        return recommend.pair_profitable_swaps(weakest_df, self.candidates, self.rules)

    @cached_property
    def best(self) -> DataFrame:
        return recommend.select_best_items(
            repartition_if_large(self.rows, *STORE_KEY, n_tasks=self.n_tasks)
        )

    @cached_property
    def advice(self) -> DataFrame:
        return recommend.advice(self.swaps, self.best)
