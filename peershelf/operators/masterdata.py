"""Clean and deduplicate master data to one row per item, store, promotion month and price.

The current version of a record is selected with an aggregate rather than a window. This combines duplicates before
the shuffle, and it tells Catalyst that the key is unique, so it can eliminate lookup joins whose columns are unused.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peershelf.functions import aliased_exprs
from peershelf.functions.calendar import in_periods
from peershelf.functions.text import remove_spaces, trim_to_null
from peershelf.operators.skew import with_running_total

# Business unit code of the store chain in the group-wide catalog.
CHAIN_BUSINESS_UNIT = "1"
ITEM_ATTRIBUTES = [
    "item_name",
    "large_id",
    "large_name",
    "line_id",
    "line_name",
    "class_id",
    "class_name",
    "subclass_id",
    "subclass",
]
STORE_VERSION_ATTRIBUTES = ["store_name", "region_id", "open_date", "close_date"]
# Promotion kinds by precedence: buy two get one, buy one get one, discount.
PROMO_KINDS = ["b2g1", "b1g1", "disc"]


def _nulls_last_sql(*exprs: str) -> str:
    return ", ".join(f"{expr} IS NULL, {expr}" for expr in exprs)


# Newest version first: latest open date, then still open, then latest close date.
_STORE_VERSION_ORDER = f"struct({_nulls_last_sql('-unix_date(open_date)')}, -unix_date(close_date), {_nulls_last_sql('store_name', 'region_id')})"


def _select_first_per_key(
    df: DataFrame, key: str, attributes: Sequence[str], order_by: str
) -> DataFrame:
    first_row_agg = aliased_exprs(
        chosen=f"min_by(struct({', '.join(attributes)}), {order_by})"
    )
    return (
        df.filter(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(*first_row_agg)
        .selectExpr(key, "chosen.*")
    )


def item_master(catalog: DataFrame, compact_names: bool = True) -> DataFrame:
    """Return the chain's items, with spaces removed from ids and, if `compact_names` is set, from names.

    Conflicting entries are deduplicated by keeping the first in attribute order, with nulls last.
    """
    cols_to_clean = ["item_id", "item_name"] if compact_names else ["item_id"]
    chain_items = catalog.filter(f"business_unit = '{CHAIN_BUSINESS_UNIT}'")
    items = chain_items.withColumns(
        {name: F.expr(remove_spaces(name)) for name in cols_to_clean}
    )
    return _select_first_per_key(
        items,
        "item_id",
        ITEM_ATTRIBUTES,
        f"struct({_nulls_last_sql(*ITEM_ATTRIBUTES)})",
    )


def get_current_stores(history: DataFrame) -> DataFrame:
    """Return the latest version of each store, including closed stores."""
    return _select_first_per_key(
        history, "store_id", STORE_VERSION_ATTRIBUTES, _STORE_VERSION_ORDER
    )


def get_superseded_stores(history: DataFrame) -> DataFrame:
    """Return all store versions except the current one, with `version_rank` starting at 2 from newest to oldest."""
    versions = (
        history.filter("store_id IS NOT NULL")
        .groupBy("store_id", *STORE_VERSION_ATTRIBUTES)
        .agg(*aliased_exprs(copies="count(*)"))
    )
    return (
        with_running_total(versions, ["store_id"], [_STORE_VERSION_ORDER], "copies")
        .selectExpr(
            "store_id",
            "explode(sequence(int(running - copies + 1), int(running))) AS version_rank",
            *STORE_VERSION_ATTRIBUTES,
        )
        .filter("version_rank > 1")
    )


def get_store_lifespans(history: DataFrame) -> DataFrame:
    """Return each store's name and open date from its earliest version, and the close date from its current one."""
    return (
        history.filter("store_id IS NOT NULL")
        .groupBy("store_id")
        .agg(
            *aliased_exprs(
                earliest=f"max_by(struct(store_name, open_date), {_STORE_VERSION_ORDER})",
                close_date=f"min_by(close_date, {_STORE_VERSION_ORDER})",
            )
        )
        .selectExpr("store_id", "earliest.*", "close_date")
    )


def get_store_type_assignments(store_types: DataFrame) -> DataFrame:
    """Return the distinct store type assignments per product line, dropping rows with nulls."""
    return store_types.dropna().distinct()


def get_set_components(components: DataFrame) -> DataFrame:
    """Return the components of each set per region, deduplicated to the largest `factor`, which must be at least 1."""
    return (
        components.filter(
            "item_id IS NOT NULL AND component_id IS NOT NULL AND factor >= 1"
        )
        .groupBy("item_id", "region_id", "component_id")
        .agg(*aliased_exprs(factor="max(factor)"))
    )


def first_active_promo_sql(level_exprs: Mapping[str, str]) -> str:
    """Build SQL that returns the tag of the first promotion kind whose level is above 0, or "NONE"."""
    cases = " ".join(
        f"WHEN {level} > 0 THEN '{kind.upper()}'" for kind, level in level_exprs.items()
    )
    return f"CASE {cases} ELSE 'NONE' END"


def build_promo_calendar(promotions: DataFrame) -> DataFrame:
    """Aggregate promotions to one row per item and month, tagged under both the default and discount-first precedence."""
    level_exprs = {kind: f"max({kind})" for kind in PROMO_KINDS}
    tag_exprs = {
        "promo": first_active_promo_sql(level_exprs),
        "promo_disc_first": first_active_promo_sql(dict(reversed(level_exprs.items()))),
    }
    return (
        promotions.filter("item_id IS NOT NULL AND yyyymm IS NOT NULL")
        .groupBy("item_id", "yyyymm")
        .agg(*aliased_exprs(**level_exprs, event_day="max(event_day)", **tag_exprs))
    )


def current_prices(versions: DataFrame) -> DataFrame:
    """Return the latest price version per item and region, breaking ties by highest price, then highest cost."""
    return (
        versions.filter("item_id IS NOT NULL")
        .groupBy("item_id", "region_id")
        .agg(*aliased_exprs(latest="max(struct(inserted_at, price, cost))"))
        .selectExpr(
            "item_id", "region_id", "latest.price", "latest.cost", "latest.inserted_at"
        )
    )


def get_current_statuses(statuses: DataFrame) -> DataFrame:
    """Return the latest classification of each item."""
    order_by = f"struct({_nulls_last_sql('-unix_date(class_date)', 'organize_kind')})"
    return _select_first_per_key(
        statuses, "item_id", ["class_date", "organize_kind"], order_by
    )


def flag_new_items(statuses: DataFrame, period: date) -> DataFrame:
    """Add `is_new` for items last classified within `period`, which are too recent to evaluate on that period's sales."""
    return statuses.selectExpr(
        "*", f"coalesce({in_periods('class_date', [period])}, false) AS is_new"
    )


def get_superseded_versions(versions: DataFrame, current: DataFrame) -> DataFrame:
    """Return the item record versions superseded by `current`, including duplicates."""
    return versions.filter("item_id IS NOT NULL").exceptAll(
        current.select(versions.columns)
    )


def get_reserved_items(targets: DataFrame, items: DataFrame) -> DataFrame:
    """Return items reserved for special markets, one row per item and market, with item attributes where available."""
    item_attributes = items.select(
        "item_id", "item_name", "large_id", "line_id", "class_id", "class_name"
    )
    return targets.dropna().distinct().join(item_attributes, "item_id", "left")


def deduplicate_item_groups(item_groups: DataFrame) -> DataFrame:
    """Clean a possibly hand-maintained mapping and keep the smallest `group_id` for each item."""
    cleaned = item_groups.select(
        *aliased_exprs(
            item_id=remove_spaces("string(item_id)"),
            group_id=trim_to_null("string(group_id)"),
        )
    )
    return (
        cleaned.dropna()
        .groupBy("item_id")
        .agg(*aliased_exprs(group_id="min(group_id)"))
    )
