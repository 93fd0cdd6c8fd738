"""Logistic regression models for predicting top sellers."""
