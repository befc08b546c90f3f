"""Spark jobs that turn dirty movie exports and a change feed into keyed tables and reports."""

__version__ = "0.1.0"
