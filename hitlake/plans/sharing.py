"""Lake rows that can be given to others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitlake.schema import LAKE_COLUMNS
from hitlake.sources.catalog import run_dir

VISITOR = "fullVisitorId"


def pseudonym(column: str, secret: str) -> Column:
    """A keyed digest of a text column: equal for equal values, and not to be worked out without the secret."""
    key = F.lit(f"{column}\0{secret}\0")
    return F.sha2(F.concat(key, F.sha2(F.concat(key, F.col(column)), 256)), 256)


def anonymised(lake: DataFrame, secret: str, smallest: int = 10) -> DataFrame:
    """All rows, with pseudonyms for visitors and orders and without rare cities and search texts.

    A city stays where at least `smallest` visitors share this country and city, a
    search text where so many used exactly it; elsewhere they are NULL. Visitors are
    counted over the whole lake. The same secret gives the same pseudonyms in every export.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    out = lake.select(*LAKE_COLUMNS)
    for column, group in (("city", ["country", "city"]), ("searchKeyword", ["searchKeyword"])):
        # Written out, the common values have a known size, by which Spark chooses the join.
        path = run_dir(lake.sparkSession, f"common-{column}")
        common = lake.where(F.col(column).isNotNull()).groupBy(*group).agg(F.count_distinct(VISITOR).alias("visitors")).where(F.col("visitors") >= smallest)
        common.select(*(F.col(c).alias(f"common_{c}") for c in group)).write.parquet(path)
        found = lake.sparkSession.read.parquet(path)
        same = F.col(column) == F.col(f"common_{column}")
        for other in group[:-1]:
            same &= F.col(other).eqNullSafe(F.col(f"common_{other}"))
        out = out.join(found, same, "left").withColumn(column, F.col(f"common_{column}")).select(*LAKE_COLUMNS)
    return out.withColumns({c: pseudonym(c, secret) for c in (VISITOR, "transactionId")})
