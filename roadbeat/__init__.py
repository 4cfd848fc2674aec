"""Roadbeat: Spark jobs that turn polled road speeds into features, forecasts and traffic reports."""

__version__ = "0.1.0"
