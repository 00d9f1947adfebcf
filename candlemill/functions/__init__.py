"""Expressions shared by the jobs: text cleaning, exact arithmetic, periods and statistics.

Each function takes and returns Spark SQL expression strings, for use in ``selectExpr``, ``where`` and ``expr``. This
sends a whole expression to the JVM in one call, whereas ``Column`` objects take about a dozen calls per operator.
"""
