"""Spark ML models for imputing, correcting and clustering stored forecasts."""
