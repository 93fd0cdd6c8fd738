"""Incremental tracking of the loads delivered by the POS feeds, without rereading any file.

A *load* is the data that one feed delivered for one period on one day. It is identified by its *digest*: a row count
and a checksum. Digests are additive across files, so splitting, moving or compacting files does not change them.
"""

from collections import defaultdict
from collections.abc import Collection
from datetime import date
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from peershelf.functions import aliased_exprs
from peershelf.functions.calendar import in_periods, period_start_of
from peershelf.functions.stats import window_clause
from peershelf.operators.joins import broadcast_if_small
from peershelf.plans.flow import Chain, Outputs
from peershelf.sources.schemas import SCHEMAS
from peershelf.sources.warehouse import FILE_COLUMNS

FEED_TABLES = ("pos_lines", "pos_headers")
LOAD_KEY = ["period", "load"]

# Maps period -> load -> digest. A period maps to None if its partitions contain different loads.
LoadLedger = dict[str, dict[str, list[int]] | None]


class FileManifest:
    """The `till_files` manifest table, with one row per *part*: the rows of one load in one input file.

    Files are identified by the path, size and modification time from a file listing. Only new or changed files are read.
    """

    def __init__(self, chain: Chain, catalog: Outputs):
        self._chain = chain
        self._table = catalog.table("till_files", ())

    def parts(
        self, periods: Collection[date] | None = None, remember: bool = True
    ) -> DataFrame:
        """Return the parts currently in the warehouse for `periods`, updating the manifest if `remember` is set.

        Without `remember`, no other period is read, and a load's untracked files are aggregated into one digest.
        """
        part_dfs = []
        for feed in FEED_TABLES:
            feed_df = self._chain.read_with_files(feed).filter(
                in_periods("oper_date", None if remember else periods)
            )
            if self._table.exists():
                listing_df = self._chain.files(feed)
                manifest_df = self._table.read()
                part_dfs.append(manifest_df.join(listing_df, FILE_COLUMNS, "left_semi"))
                feed_df = _filter_by_files(
                    feed_df, listing_df.join(manifest_df, FILE_COLUMNS, "left_anti")
                )
            part_dfs.append(
                describe_loads(feed, feed_df, *(FILE_COLUMNS if remember else ()))
            )
        parts_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), part_dfs
        )
        parts_df = (
            self._table.replace(parts_df.hint("rebalance")) if remember else parts_df
        )
        return self._chain.as_loaded(
            parts_df.filter(in_periods("date(period)", periods))
        )

    def rows(self, parts_df: DataFrame) -> list[DataFrame]:
        """Return the POS lines and headers for the given parts, reading only the files that contain them."""
        part_keys_df = broadcast_if_small(parts_df.select("file_path", *LOAD_KEY))
        feed_dfs = (
            _filter_by_files(self._chain.read_with_files(feed), parts_df).select(
                "*", *load_key_columns(feed)
            )
            for feed in FEED_TABLES
        )
        return [
            df.join(part_keys_df, part_keys_df.columns, "left_semi") for df in feed_dfs
        ]


def load_key_columns(feed: str) -> list[Column]:
    """Return the column expressions that derive a row's `LOAD_KEY`."""
    return aliased_exprs(
        period=f"string({period_start_of('oper_date')})",
        load=f"concat('{feed} ', date(loaded_at))",
    )


def describe_loads(feed: str, rows: DataFrame, *keys: str) -> DataFrame:
    """Aggregate a feed's rows by load and `keys`, returning the `loaded_at` date and digest of each group."""
    daily_df = rows.groupBy(
        *keys, "oper_date", *aliased_exprs(loaded_at="date(loaded_at)")
    ).agg(
        *aliased_exprs(
            n_rows="count(*)",
            checksum=f"sum(xxhash64({', '.join(SCHEMAS[feed])}) >> 40)",
        )
    )
    digest_exprs = aliased_exprs(n_rows="sum(n_rows)", checksum="sum(checksum)")
    return daily_df.groupBy(*keys, *load_key_columns(feed), "loaded_at").agg(
        *digest_exprs
    )


def build_ledger(parts_df: DataFrame) -> LoadLedger:
    """Sum the part digests by load. This collects a few dozen loads per period, regardless of row and file counts."""
    ledger = defaultdict(dict)
    for period, load, *digest in (
        parts_df.groupBy(*LOAD_KEY).sum("n_rows", "checksum").collect()
    ):
        ledger[period][load] = digest
    return dict(ledger)


def flag_loaded_parts(parts_df: DataFrame, ledger: LoadLedger) -> DataFrame:
    """Add a `held` flag that is true for the oldest parts of each load, up to the load's row count in `ledger`."""
    row_counts = [
        (period, load, digest[0])
        for period, loads in ledger.items()
        for load, digest in (loads or {}).items()
    ]
    schema = pa.schema(
        {"period": pa.string(), "load": pa.string(), "n_held": pa.int64()}
    )
    counts_table = pa.Table.from_pylist(
        [dict(zip(schema.names, record)) for record in row_counts], schema
    )
    running_total_expr = (
        f"sum(n_rows) {window_clause(LOAD_KEY, 'file_modification_time, file_path')}"
    )
    with_counts_df = parts_df.join(
        parts_df.sparkSession.createDataFrame(counts_table), LOAD_KEY, "left"
    )
    return with_counts_df.selectExpr(
        "* EXCEPT (n_held)", f"{running_total_expr} <= coalesce(n_held, 0) AS held"
    )


def _filter_by_files(rows: DataFrame, files_df: DataFrame) -> DataFrame:
    """Filter `rows` by file path. The collected paths are a subset of Spark's own file index, which this filter prunes."""
    return rows.filter(
        col("file_path").isin(
            [path for path, in files_df.select("file_path").distinct().collect()]
        )
    )
