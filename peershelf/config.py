"""Business parameters for the jobs. Settings that only affect how work is partitioned are in `tuning`."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from peershelf.periods import validate_period


@dataclass(frozen=True)
class Rules:
    """Business rules for sales cleaning, peer selection and item recommendation."""

    # Expand multi-packs and bundles into their components.
    expand_sets: bool = True
    # Split a set's amount across its components instead of assigning the full amount to each.
    split_set_amount: bool = False
    # When promotions overlap, give discounts priority over free-unit offers.
    discount_first: bool = False
    # A receipt row more than this many standard deviations from its group mean is an outlier.
    outlier_sigmas: float = 2.0
    # Keep rows that cannot be tested for outliers because the value is null or the group has only one row.
    keep_untestable: bool = False
    # Maximum units per receipt under the capped rule, excluding free-unit promotions.
    unit_cap: float = 5.0

    # Quartile method used for the rarity outlier fence: "averaged" or "linear".
    quartiles: str = "averaged"
    # Classes whose name contains this word ("online") are not stocked on shelves.
    online_marker: str = "온라인"

    # Compute cosine similarity norms over the items both stores carry ("common") or all their items ("full").
    cosine: str = "common"
    # Minimum number of common items for two stores to be peers.
    min_overlap: int = 1
    # Inclusive range of candidate similarity thresholds, in percent.
    lowest_threshold: int = 90
    highest_threshold: int = 98
    # Minimum number of peers a store needs to get predictions.
    min_peers: int = 5
    # Cumulative share of a store's units in a product line that defines its top sellers.
    top_share: float = 0.8

    # Minimum share of stores of the same type that must carry an item for it to be recommended.
    min_carry_rate: float = 0.1
    # Minimum gain in daily units for a swap: about one extra unit every two weeks.
    min_gain: float = 0.07
    # Stricter swaps do not remove items whose sell-through (units sold per unit received) is at least this value.
    sell_through_limit: float = 1.08
    # Category level within which items can be swapped: "subclass" or "class".
    shelf_level: str = "subclass"

    def __post_init__(self):
        choices = {
            "quartiles": ("averaged", "linear"),
            "cosine": ("common", "full"),
            "shelf_level": ("subclass", "class"),
        }
        for name, allowed in choices.items():
            if getattr(self, name) not in allowed:
                raise ValueError(
                    f"{name} must be one of {allowed}, got {getattr(self, name)!r}"
                )
        if not 0 < self.lowest_threshold <= self.highest_threshold <= 100:
            raise ValueError(
                "thresholds must satisfy 0 < lowest_threshold <= highest_threshold <= 100"
            )
        for name in ("outlier_sigmas", "min_overlap", "min_peers", "top_share"):
            if getattr(self, name) <= 0:
                raise ValueError(
                    f"{name} must be positive, got {getattr(self, name)!r}"
                )

    @property
    def thresholds(self) -> range:
        return range(self.lowest_threshold, self.highest_threshold + 1)

    @property
    def shelf_column(self) -> str:
        return "subclass" if self.shelf_level == "subclass" else "class_name"


@dataclass(frozen=True)
class Schedule:
    """Dates for one recommendation run.

    Models are trained on `train_period`, with labels from the following half-month, and applied to
    `score_period`. Stock movements are counted from `stock_from` to `stock_to`, inclusive.
    """

    train_period: date = date(2021, 4, 1)
    score_period: date = date(2021, 4, 16)
    stock_from: date = date(2021, 5, 16)
    stock_to: date = date(2021, 5, 31)

    def __post_init__(self):
        if validate_period(self.train_period) >= validate_period(self.score_period):
            raise ValueError("train_period must lie before score_period")
        if self.stock_from > self.stock_to:
            raise ValueError("stock_from must not lie after stock_to")


@dataclass(frozen=True)
class Selection:
    """Exact-match filters on the product lines and store types in a run; None selects all."""

    lines: Collection[str] | None = None
    store_types: Collection[str] | None = None

    def __post_init__(self):
        if isinstance(self.lines, str) or isinstance(self.store_types, str):
            raise ValueError("lines and store_types must be lists of codes")

    @property
    def scope(self) -> dict[str, Collection[str]]:
        """Mapping from each filtered column to its allowed values."""
        filters = {"line_id": self.lines, "store_type": self.store_types}
        return {
            column: values for column, values in filters.items() if values is not None
        }


DEFAULT_RULES = Rules()
DEFAULT_SCHEDULE = Schedule()
DEFAULT_SELECTION = Selection()
