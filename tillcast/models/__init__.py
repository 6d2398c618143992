"""Regression models of order amounts: inputs, training, storage, scoring and evaluation."""
