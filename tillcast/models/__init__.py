"""Demand model training, scoring, evaluation and forecasting."""
