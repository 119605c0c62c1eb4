"""A Spark data warehouse for frequently revised hourly weather forecasts."""

__version__ = "0.1.0"
