"""Structured Streaming jobs that keep the tables and reports up to date as files arrive."""
