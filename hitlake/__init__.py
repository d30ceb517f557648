"""hitlake: clickstream ingest and reporting on Spark.

Session hits arrive as JSON messages on a topic or as CSV exports. The library
decodes, types and cleans them, appends them to a lake table, and reports on
traffic, visitors per channel and top products, in batch or with Structured
Streaming. Every operator is a plain function from DataFrame to DataFrame built
from Spark's own expressions, so the same code serves batch and streaming plans.
"""

from hitlake.schema import FIELD_NAMES, HIT_SCHEMA, LAKE_COLUMNS, LAKE_SCHEMA

__version__ = "0.1.0"

__all__ = ["FIELD_NAMES", "HIT_SCHEMA", "LAKE_COLUMNS", "LAKE_SCHEMA", "__version__"]
