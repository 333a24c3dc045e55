"""Scalar expression helpers for JSON, time and money.

They take and return Spark SQL expression strings, for use in `selectExpr`, `where` and `expr`.
A string reaches the JVM in a single call, whereas a `Column` tree costs several calls per node.
With this library's wide, strictly typed projections, that overhead would dominate the runtime of small loads.
"""
