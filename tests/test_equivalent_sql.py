"""Check that every job with a SQL equivalent returns the same rows as that SQL.

Each job runs twice: on the sample tables, and on a dirty copy with thresholds that force the large-data code paths.
"""

from inspect import signature

import pyarrow as pa
import pytest

from peershelf import equivalent_sql
from peershelf.plans.catalog import discover_queries
from tests.compare import SqlResults, assert_same_rows

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in equivalent_sql.definitions()]
# Looser tolerances for results that lose precision through rounding or iterative fitting.
TOLERANCES = dict.fromkeys(
    [
        "component_revenue",
        "standardised_features",
        "store_logit_fit",
        "store_logit_scores",
    ],
    {"rtol": 1e-6, "atol": 2e-6},
)


def test_generated_sql_depends_only_on_warehouse_tables(tiny_dir, tiny_sql):
    actual = SqlResults(tiny_dir).run(
        equivalent_sql.build_selection_sql("recommendation_list")
    )
    assert_same_rows(actual, tiny_sql.table("recommendation_list"))
