"""String cleanup for fixed-width fields, where spaces are padding and an empty value means null."""


def trim_to_null(text: str) -> str:
    """Trim spaces and convert empty strings to null. Tabs, line breaks and full-width spaces are preserved."""
    return f"nullif(trim({text}), '')"


def remove_spaces(text: str) -> str:
    """Remove all spaces, including internal ones, and convert empty strings to null."""
    return f"nullif(replace({text}, ' ', ''), '')"


def store_id_from_code(store_code: str) -> str:
    """Convert a store code from the stock system to a store id."""
    return f"concat('V', {remove_spaces(store_code)})"
