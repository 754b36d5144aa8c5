"""Column-level building blocks: text parsing, business rules and masking.

Every function here takes and returns ``pyspark.sql.Column`` objects built
from Spark's own expressions, so they run inside whole-stage code generation
and serve batch and streaming DataFrames alike.
"""
