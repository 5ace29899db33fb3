"""Scalar SQL expression builders. Each takes SQL expressions (usually column names) and returns one.

Expressions are strings, so the same definition works in ``selectExpr``, ``where``, ``F.expr`` and ``spark.sql``,
and a wide projection needs only one JVM call. All use only built-in functions, do not raise on invalid values
in ANSI mode, and are independent of the session time zone.
"""
