"""TF-IDF weights per store and item."""
