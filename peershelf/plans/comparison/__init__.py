"""Comparison of random forests and regularised logistic regression models."""
