"""Column expressions: typed parsing of hit text and row predicates.

Everything here returns a ``pyspark.sql.Column`` built from Spark built-ins, so
it stays inside whole-stage code generation on batch and streaming plans.
"""
from hitlake.functions.predicates import has_value, is_blank_or_token

__all__ = [
    "has_value",
    "is_blank_or_token",
]
