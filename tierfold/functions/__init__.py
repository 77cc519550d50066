"""Scalar and aggregate expressions. Every function here takes and returns Spark SQL strings."""
