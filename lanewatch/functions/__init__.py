"""Builders for scalar Spark SQL expressions.

Every function takes SQL text (usually a column name) and returns SQL text, for use in
``selectExpr``, ``where`` or ``spark.sql``. The expressions never raise on malformed values and do
not depend on the session's time zone or ANSI mode.
"""
