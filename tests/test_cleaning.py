"""Tests for set expansion, promotions and outlier detection under default and alternative rules."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import broadcast, count, spark_partition_id

from peershelf.config import DEFAULT_RULES
from peershelf.operators import cleaning
from peershelf.plans.cleaning import queries
from peershelf.plans.flow import CappedSalesPipeline, SalesPipeline
from tests.compare import get_physical_plan, values
from tests.made_up import (
    SINGLE_GROUP_EXPRS,
    SMALL_CHAIN_TABLES,
    make_pos_line,
    write_warehouse,
)


@pytest.fixture(scope="module")
def bundle_dir(tmp_path_factory):
    """Write a four-unit sale of a two-component set, with all promotions active and an unknown store region."""
    components = [
        ("cream", 1.0, None),
        ("cream", 2.0, " "),
        ("straw", 3.0, None),
        ("bread", 0.5, None),
        ("bread", 1.0, "07"),
    ]
    return write_warehouse(
        tmp_path_factory.mktemp("bundle"),
        pos_lines=[make_pos_line(qty=4.0, price=5.0)],
        set_components=[
            dict(
                zip(("component_id", "factor", "region_id"), component), item_id="milk"
            )
            for component in components
        ],
        promotions=[
            {
                "item_id": "milk",
                "yyyymm": "202104",
                "b2g1": 1.0,
                "b1g1": 1.0,
                "disc": 1.0,
            }
        ],
        **SMALL_CHAIN_TABLES,
    )


@pytest.mark.parametrize(
    ("changes", "expected"),
    [
        (
            {},
            [
                ("cream", "cream", "B2G1", 8.0, 10.0),
                ("straw", "milk", "B2G1", 12.0, 10.0),
            ],
        ),
        (
            {"split_set_amount": True},
            [
                ("cream", "cream", "B2G1", 8.0, 5.0),
                ("straw", "milk", "B2G1", 12.0, 5.0),
            ],
        ),
        (
            {"expand_sets": False, "discount_first": True},
            [("milk", "milk", "DISC", 4.0, 10.0)],
        ),
    ],
)
def test_set_expansion(spark, bundle_dir, changes, expected):
    expanded_df = queries.set_expansion(
        spark, bundle_dir, rules=replace(DEFAULT_RULES, **changes)
    )
    assert (
        values(expanded_df, "item_id", "item_name", "promo", "qty", "amt") == expected
    )


@pytest.fixture(params=[True, False], ids=["window", "join"])
def tested(request, frame):
    """Return a factory that builds one null-class outlier group, with its moments, from (quantity, count) pairs."""

    def build(counts, promo="NONE"):
        df = frame("qty double, n bigint", counts).selectExpr(
            "*",
            *SINGLE_GROUP_EXPRS,
            "'V1' AS store_id",
            "string(NULL) AS class_id",
            f"'{promo}' AS promo",
            "7D AS amt",
        )
        return cleaning.with_moments(df, colocated=request.param)

    return build


@pytest.mark.parametrize(
    ("counts", "kept"),
    [
        pytest.param([(1.0, 1)], [], id="alone"),
        pytest.param([(0.1, 3), (None, 2)], [0.1], id="all equal"),
        pytest.param(
            [(0.0, 7), (-2.0, 1), (2.0, 1)], [-2.0, 0.0, 2.0], id="on the fences"
        ),
        pytest.param([(0.0, 8), (-2.0, 1), (2.0, 1)], [0.0], id="just beyond"),
        pytest.param(
            [(1e9, 7), (1e9 - 2, 1), (1e9 + 2, 1)],
            [1e9 - 2, 1e9, 1e9 + 2],
            id="huge and on the fences",
        ),
        pytest.param(
            [(1e9, 8), (1e9 - 2, 1), (1e9 + 2, 1)], [1e9], id="huge and beyond"
        ),
    ],
)
def test_stddev_outlier_rule(tested, counts, kept):
    assert (
        values(
            cleaning.flag_outliers(tested(counts), DEFAULT_RULES).filter("kept"), "qty"
        )
        == kept
    )


def test_untestable_rows_can_be_kept(tested):
    flagged_df = cleaning.flag_outliers(
        tested([(1.0, 1), (None, 1)]), replace(DEFAULT_RULES, keep_untestable=True)
    )
    assert values(flagged_df.filter("kept"), "qty") == [None, 1.0]


@pytest.mark.parametrize(
    ("promo", "kept"), [("DISC", [None, 5.0]), ("B1G1", [None, 5.0, 6.0])]
)
def test_capped_outlier_rule(tested, promo, kept):
    flagged_df = cleaning.flag_outliers_capped(
        tested([(None, 1), (5.0, 9), (6.0, 9), (90.0, 1)], promo), DEFAULT_RULES
    )
    assert values(flagged_df.filter("kept"), "qty") == kept


@pytest.mark.parametrize("preparation", [SalesPipeline, CappedSalesPipeline])
def test_partition_count_scales_with_sales_volume(spark, tmp_path, preparation):
    session = spark.newSession()
    session.conf.set("spark.peershelf.dealtRows", 10)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    stores = [f"V{number}" for number in range(400)]
    store_types = [
        {"store_type": "A1", "store_id": store, "line_id": "39"} for store in stores
    ]
    pos_lines = [make_pos_line(store_id=store) for store in stores]
    warehouse_dir = write_warehouse(
        tmp_path,
        pos_lines=pos_lines,
        **SMALL_CHAIN_TABLES | {"store_types": store_types},
    )
    pipeline = preparation.open(session, warehouse_dir)
    # Simulate a large chain, where only the item catalog is small enough to broadcast.
    pipeline.item_profiles = broadcast(pipeline.item_profiles)
    counts_df, colocated = pipeline.tally

    assert colocated
    for df in (pipeline.sold, counts_df):
        partition_sizes = values(
            df.groupBy(spark_partition_id()).agg(count("qty").alias("n_rows")), "n_rows"
        )
        assert sum(partition_sizes) == 400 and max(partition_sizes) <= 25


def test_receipts_are_aggregated_and_counted_after_single_shuffle(spark, bundle_dir):
    plan = get_physical_plan(cleaning.tally(SalesPipeline.open(spark, bundle_dir).sold))
    assert (
        plan.count("Exchange") == 1 and "Aggregate" not in plan.partition("Exchange")[2]
    )
