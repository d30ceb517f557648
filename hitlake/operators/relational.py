"""Relational building blocks of the reports: filters, counts, ranks and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitlake.schema import PAGE

# Log2 of the registers of a distinct-count sketch; small groups are counted exactly.
SKETCH_BITS = 14


def page_hits(df: DataFrame, hit_type: str = PAGE, column: str = "type") -> DataFrame:
    """Keep rows whose ``column`` equals ``hit_type`` exactly; NULL is dropped."""
    return df.where(F.col(column) == F.lit(hit_type))


def project(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Pick, order and rename columns."""
    return df.select(*columns)


def count_rows(df: DataFrame, by: Sequence[str] = (), name: str = "count") -> DataFrame:
    """Count rows overall (one row, 0 when empty) or per group; NULL is a group."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias(name))


def count_unique(df: DataFrame, column: str, by: Sequence[str] = (), name: str = "unique") -> DataFrame:
    """Exact distinct count of non-NULL ``column`` values, overall or per group."""
    return df.groupBy(*by).agg(F.count_distinct(F.col(column)).alias(name))


def estimated_unique(column: str) -> Column:
    """An aggregate: the estimated number of distinct non-NULL values, within about 1%."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), F.lit(SKETCH_BITS))), F.lit(0)).cast("long")


def count_unique_approx(df: DataFrame, column: str, by: Sequence[str] = (), name: str = "unique",
                        null_is_value: bool = False) -> DataFrame:
    """Estimated distinct count with a sketch of bounded size per group.

    With ``null_is_value`` a NULL counts as one more value, as in a distinct
    over pairs.
    """
    est = estimated_unique(column)
    if null_is_value:
        est = est + F.max(F.col(column).isNull().cast("long"))
    return df.groupBy(*by).agg(est.cast("long").alias(name))


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per distinct combination of ``keys``; NULL counts as a value."""
    return df.select(*keys).distinct()


def top_ranked(df: DataFrame, metric: str, n: int, name: str = "rank") -> DataFrame:
    """Rank all rows by ``metric``, highest first, and keep ranks up to ``n``, ties included.

    The window has no partition, but Spark plans a per-partition group limit
    before the single-partition exchange, so only about ``n`` rows per input
    partition reach the final ranking.
    """
    w = Window.orderBy(F.col(metric).desc_nulls_last())
    return df.withColumn(name, F.rank().over(w)).where(F.col(name) <= n)


def sort_desc(df: DataFrame, column: str) -> DataFrame:
    """Sort by ``column`` descending, NULLs last."""
    return df.orderBy(F.col(column).desc_nulls_last())


def top_k(df: DataFrame, metric: str, k: int, tie_break: str) -> DataFrame:
    """The ``k`` rows with the highest ``metric``, ties broken by ``tie_break`` ascending, NULLs last.

    Planned as a per-partition top-k followed by a merge, without a full sort.
    """
    return df.orderBy(F.col(metric).desc_nulls_last(), F.col(tie_break).asc_nulls_last()).limit(k)
