"""Cleaning operators for hit rows: blanks, placeholders, repeats, spellings, units."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitlake.functions.predicates import has_value_sql, sql_identifier
from hitlake.schema import FIELD_NAMES, MINUTES_COLUMN, PLACEHOLDER


def _string_columns(df: DataFrame, columns: Sequence[str] | None) -> list[str]:
    strings = [name for name, kind in df.dtypes if kind == "string"]
    return strings if columns is None else [c for c in columns if c in strings]


def fill_null_strings(df: DataFrame, value: str = "", columns: Sequence[str] | None = None) -> DataFrame:
    """Replace NULL by ``value`` in string columns only; other columns keep their NULLs."""
    targets = set(_string_columns(df, columns))
    return df.select(*[F.coalesce(F.col(c), F.lit(value)).alias(c) if c in targets else F.col(c)
                       for c in df.columns])


def blank_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Turn ``''`` into NULL in string columns, in one projection and without trimming."""
    targets = set(_string_columns(df, columns))
    return df.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if c in targets else F.col(c)
                       for c in df.columns])


def drop_placeholder_rows(df: DataFrame, token: str | None = PLACEHOLDER,
                          columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows in which every tested column is NULL, ``''`` or exactly ``token``.

    ``columns`` defaults to the hit fields present in ``df``; other columns,
    such as message metadata, take no part in the test and are kept. Non-text
    columns count as a value when they are not NULL. Kept rows are unchanged.

    The test is a higher-order ``filter`` over a one-element array of the whole
    row, then ``inline``. A plain ``where`` over 30-odd rewritten columns makes
    constraint propagation grow without bound and stalls planning.
    """
    tested = list(columns) if columns is not None else [c for c in df.columns if c in FIELD_NAMES]
    kinds = dict(df.dtypes)
    row = ", ".join(sql_identifier(c) for c in df.columns)
    keep = has_value_sql([(c, kinds[c] == "string") for c in tested], token, prefix="r.")
    return df.select(F.expr(f"inline(filter(array(struct({row})), r -> {keep}))"))


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()) -> DataFrame:
    """Keep one row per key: the one that sorts first.

    Rows are ordered by ``order_by`` and then by every other column in table
    order, each ascending with NULLs last, so the choice is deterministic and
    exact repeats give one row. NULL keys are equal, as in ``groupBy``.

    Implemented as ``min`` over a struct that leads with the sort key: an
    aggregate with a map-side partial step, so a visitor or visit holding a
    large share of the rows is reduced before the shuffle.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order = list(order_by) + [c for c in rest if c not in order_by]
    parts: list[Column] = []
    for i, c in enumerate(order):
        parts.append(F.col(c).isNull().alias(f"_n{i}"))
        parts.append(F.col(c).alias(c))
    best = df.groupBy(*keys).agg(F.min(F.struct(*parts)).alias("_first"))
    return best.select(*[F.col(c) if c in keys else F.col(f"_first.`{c}`").alias(c) for c in df.columns])


def remap_values(df: DataFrame, column: str, mapping: Mapping[str, str] | DataFrame | None,
                 from_col: str = "from_country", to_col: str = "to_country") -> DataFrame:
    """Replace exact matches in ``column`` by their mapped value, in a single pass.

    A replacement that is itself a source value is not mapped again. ``mapping``
    is a dict or a DataFrame of (``from_col``, ``to_col``), joined with the
    rows; Spark broadcasts it if it is small. Of a source value listed more
    than once, the first target in order counts, so no row is doubled.
    """
    if mapping is None:
        return df
    if not isinstance(mapping, DataFrame):
        mapping = df.sparkSession.createDataFrame(list(mapping.items()), f"`{from_col}` string, `{to_col}` string")
    table = mapping.groupBy(F.col(from_col).alias("_from")).agg(F.min(to_col).alias("_to"))
    joined = df.join(table, F.col(column) == F.col("_from"), "left")
    fixed = F.when(F.col("_from").isNotNull(), F.col("_to")).otherwise(F.col(column))
    return joined.select(*[fixed.alias(c) if c == column else F.col(c) for c in df.columns])


def with_minutes(df: DataFrame, source: str = "timeOnSite", target: str = MINUTES_COLUMN) -> DataFrame:
    """Add ``target`` = ``source`` / 60, unrounded; NULL stays NULL."""
    return df.withColumn(target, F.col(source).cast("double") / F.lit(60.0))
