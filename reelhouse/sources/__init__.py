"""Readers for the input tables, delimited files and relational databases."""
