"""Row predicates used by the cleaning operators."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank_or_token(c: Column, token: str | None) -> Column:
    """True when ``c`` is NULL, ``''`` or exactly ``token``; never NULL itself."""
    blank = c.isNull() | (c == F.lit(""))
    if token is not None:
        blank = blank | (c == F.lit(token))
    return F.coalesce(blank, F.lit(True))


def has_value(columns: Iterable[tuple[Column, bool]], token: str | None) -> Column:
    """True when some column carries a real value.

    ``columns`` pairs each column with whether it holds text. A text column
    counts when it is neither NULL, ``''`` nor ``token``; any other column
    counts when it is not NULL. The test is null-safe, so it never yields NULL.
    """
    tests = [~is_blank_or_token(c, token) if is_text else c.isNotNull() for c, is_text in columns]
    return reduce(lambda a, b: a | b, tests, F.lit(False))


def sql_identifier(name: str) -> str:
    """``name`` quoted for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def has_value_sql(columns: Iterable[tuple[str, bool]], token: str | None, prefix: str = "") -> str:
    """The test of ``has_value`` as one SQL expression over ``prefix`` + column names.

    Built as text so the whole predicate reaches the JVM in one call; a
    Column tree of the same test over 30-odd columns takes a thousand calls.
    """
    blanks = "''" if token is None else f"'', {sql_string(token)}"
    tests = []
    for name, is_text in columns:
        ref = prefix + sql_identifier(name)
        tests.append(f"coalesce({ref}, '') NOT IN ({blanks})" if is_text else f"{ref} IS NOT NULL")
    return " OR ".join(tests) if tests else "false"
