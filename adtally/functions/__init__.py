"""Scalar and aggregate expressions, built as Spark SQL strings for ``selectExpr``, ``where`` and ``expr``.

A SQL string reaches the JVM in one Py4J call, whereas a ``Column`` takes several per operator. For expressions of
this size, that is the difference between milliseconds and seconds of planning time in every query.
"""
