"""Builders for scalar Spark SQL expressions.

Each function takes a SQL expression string (usually a quoted column name) and returns another,
ready for ``selectExpr``, ``where`` or ``expr``. Jobs apply these expressions to every column of
tables whose schema is known only at runtime. As a string, an entire expression reaches the JVM in
one Py4J call instead of one per operator. Only built-in functions are used, so rows are never
serialized to Python.
"""
