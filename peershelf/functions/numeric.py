"""SQL expressions for rounding, the sigmoid function and TF-IDF weighting."""


def rounded(value: str, digits: int) -> str:
    """Round off floating-point noise, avoiding the decimal conversion that makes `round` slow at scale."""
    return f"(rint(({value}) * 1e{digits}) / 1e{digits} + 0D)"


def sigmoid(score: str) -> str:
    """Apply the logistic function. Extreme scores saturate to exactly 0 or 1."""
    return f"(1D / (1D + exp(-({score}))))"


def term_frequency(daily_qty: str, max_daily_qty: str) -> str:
    """Normalize an item's sales by the store's best seller, from 0.1 (no sales) to 1 (the best seller)."""
    return f"(0.1D + try_divide(0.9D * {daily_qty}, {max_daily_qty}))"


def inverse_term_frequency(tf: str, max_daily_qty: str) -> str:
    """Invert `term_frequency` to recover the daily quantity."""
    return f"(({tf} - 0.1D) / 0.9D * {max_daily_qty})"


def inverse_store_frequency(n_total: str, n_stores: str) -> str:
    """Compute the IDF (rarity) of an item sold by `n_stores` out of `n_total` stores."""
    return f"(ln({n_total} / ({n_stores} + 1)) + 0.1D)"
