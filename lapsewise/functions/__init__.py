"""Scalar expression helpers. Each takes and returns Spark SQL strings, for `selectExpr`, `where` or `F.expr`.

Composing strings avoids a JVM call per operator, which keeps wide query plans fast to build.
"""
