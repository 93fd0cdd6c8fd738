"""Order statistics and joins stay exact and distributed across tasks under key skew."""

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from peershelf.functions import aliased_exprs
from peershelf.functions.stats import quantile
from peershelf.operators import cleaning
from peershelf.operators.joins import broadcast_if_small
from peershelf.operators.skew import colocate, compute_summary_stats, with_running_total
from tests.compare import values
from tests.made_up import SINGLE_GROUP_EXPRS


@pytest.mark.parametrize(
    ("numbers", "averaged", "linear"),
    [
        ([1, 2, 3, 4], (1.5, 3.5), (1.75, 3.25)),
        ([1, 2, 3, 4, 10, 20], (2, 10), (2.25, 8.5)),
        ([7], (7, 7), (7, 7)),
    ],
)
def test_quartile_definitions(frame, numbers, averaged, linear):
    df = frame("x double", [(float(number),) for number in numbers])
    for definition, expected in [("averaged", averaged), ("linear", linear)]:
        assert values(
            df, quantile("x", 0.25, definition), quantile("x", 0.75, definition)
        ) == [expected]


@pytest.mark.parametrize("session", ["spark", "tight_spark"])
def test_summary_stats_match_numpy(request, frame, session):
    rng = np.random.default_rng(1)
    sizes = {"hot": 3000, "even": 8, None: 5}
    groups = {
        key: list(zip(rng.normal(size=n).round(2), rng.integers(1, 4, n)))
        for key, n in sizes.items()
    }
    rows = [(key, x, n) for key, samples in groups.items() for x, n in samples] + [
        ("hot", None, 9),
        ("void", None, 2),
    ]
    weighted_df = frame(
        "k string, x double, w bigint", rows, request.getfixturevalue(session)
    )
    actual = {
        key: stats
        for key, *stats in compute_summary_stats(
            weighted_df, ["k"], "x", {"q1": 0.25, "q2": 0.5}, "w"
        ).collect()
    }

    assert actual.pop("void") == [2, 0, None, None, None, None, None]
    for key, samples in groups.items():
        x = np.repeat(*zip(*samples))
        quartiles = np.quantile(x, [0.25, 0.5], method="averaged_inverted_cdf")
        assert actual[key] == pytest.approx(
            [
                len(x) + 9 * (key == "hot"),
                len(x),
                x.mean(),
                x.std(ddof=1),
                x.max(),
                *quartiles,
            ]
        )


def test_running_total_of_a_hot_key_has_no_gaps(tight_spark):
    df = tight_spark.range(5000).selectExpr("if(id < 4990, 'hot', NULL) AS k", "id")
    expected = [(n, n + 1, 4990) for n in range(4990)] + [
        (n, n - 4989, 10) for n in range(4990, 5000)
    ]
    assert (
        values(with_running_total(df, ["k"], ["id"]), "id", "running", "total")
        == expected
    )


def test_only_keys_of_bounded_size_are_colocated(tight_spark):
    assert colocate(tight_spark.range(1000).selectExpr("id div 100 AS k"), ["k"])[1]
    assert not colocate(
        tight_spark.range(1000).selectExpr("least(id, 600) AS k"), ["k"]
    )[1]


@pytest.mark.parametrize(
    "value",
    [
        "repeat('é', n)",
        "sequence(1, n)",
        "struct(array(NULL, binary(space(n))))",
        "map(id, space(n))",
    ],
)
def test_broadcast_respects_byte_and_row_limits(spark, value):
    def is_broadcast(n_rows: int, width_expr: str) -> bool:
        df = (
            session.range(n_rows)
            .selectExpr("id", f"int({width_expr}) AS n")
            .selectExpr("id", f"{value} AS `a.b`")
        )
        return broadcast_if_small(df) is not df

    session = spark.newSession()
    session.conf.set("spark.peershelf.broadcastRows", 20)
    session.conf.set("spark.peershelf.broadcastBytes", 5000)
    assert is_broadcast(20, "nullif(id % 3, 0)") and is_broadcast(0, "9000")
    assert not is_broadcast(20, "if(id = 7, 9000, NULL)") and not is_broadcast(21, "1")


def test_group_moments_join_splits_skewed_partition(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    group_cols = aliased_exprs(
        store_id="string(if(id % 2 = 0, 0, id % 997))",
        class_id="string(NULL)",
        promo="'NONE'",
    )
    df = session.range(0, 100_000, 1, 16).select(
        *group_cols, *aliased_exprs(n="1", qty="double(id)", amt="double(id)")
    )
    joined_df = cleaning.with_moments(df.selectExpr("*", *SINGLE_GROUP_EXPRS).persist())

    partition_ids = (
        joined_df.select("*", spark_partition_id().alias("task"))
        .toArrow()["task"]
        .to_numpy()
    )
    session.catalog.clearCache()
    assert np.bincount(partition_ids).max() < 0.2 * len(partition_ids)
