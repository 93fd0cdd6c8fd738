"""Recommendations for items to keep, add and swap out."""
