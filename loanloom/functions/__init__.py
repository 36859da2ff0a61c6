"""Scalar SQL expression builders.

Each takes Spark SQL expression strings and returns one for use in ``F.expr``, ``selectExpr`` or ``where``. Strings
compose like Column objects, but a sixty-column projection needs one JVM call instead of a thousand. Results are the
same whether ``spark.sql.ansi.enabled`` is on or off.
"""
