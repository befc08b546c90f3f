"""Scalar expression builders.

Each function takes and returns Spark SQL expression strings, so the same definition works in
``selectExpr``, ``where`` and ``spark.sql``, and rule sets can be declared without a Spark session.
"""
