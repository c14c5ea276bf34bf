"""Scalar expressions.

Most return a Column. Those named `..._sql`, and the CSV rules, return Spark SQL strings instead,
because stored views are defined in SQL and must use the same formulas as the DataFrame code.
"""
