"""Forecasting, estimation and clustering models trained on attendance and punch data."""
