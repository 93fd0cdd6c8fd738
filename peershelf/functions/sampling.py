"""Deterministic, hash-based random numbers that are stable across task retries."""


def uniform(key: str, salt: str) -> str:
    """Hash `key` to a uniform value in [0, 1). Different salts give independent values."""
    return f"(shiftrightunsigned(xxhash64({key}, '{salt}'), 11) / {float(2**53)}D)"
