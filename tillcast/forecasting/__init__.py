"""Forecasting for multiple time series at once.

Each forecast first aggregates the history into one compact state row per series. The forecast steps are
then computed sequentially over those rows, because each step depends on the previous ones.
"""
