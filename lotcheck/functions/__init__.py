"""Scalar functions composed entirely of Spark built-ins.

Each takes Spark SQL expression strings (including plain column names) and returns one for use with
``selectExpr``, ``where`` or ``pyspark.sql.functions.expr``. Using strings means a rule over dozens
of columns needs only one JVM call and can be declared, compared and logged without a SparkSession.
"""
