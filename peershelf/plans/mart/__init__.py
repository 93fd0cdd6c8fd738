"""The receipt-level sales mart."""
