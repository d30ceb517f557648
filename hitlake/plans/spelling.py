"""Likely right spellings for rare values of a text column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlake.schema import PLACEHOLDER

#: Characters of a spelling for each edit that is allowed.
PER_EDIT = 5


def close_forms(forms: DataFrame) -> DataFrame:
    """Pairs (form, other, edits) of texts that differ by at most a fifth of the first one's length, each with itself too.

    A text with room for k edits is cut into k + 1 pieces. However the edits fall, one
    piece stays whole and lies at most k places further on or back in the other text, so
    joining the pieces of one with such parts of the other misses no pair.
    """
    allowed = f"size DIV {PER_EDIT}"
    sized = forms.select("form", F.length("form").alias("size"))
    # Piece i of a text begins at i * size / (k + 1).
    pieces = sized.select("form", "size", F.explode(F.expr(f"""transform(sequence(0, {allowed}), i -> struct(i AS piece,
        substring(form, i * size DIV ({allowed} + 1) + 1, (i + 1) * size DIV ({allowed} + 1) - i * size DIV ({allowed} + 1)) AS part))""")).alias("p")).select("form", "size", "p.*")
    # The lengths a text may have that this one can be reached from.
    reached = sized.select(F.col("form").alias("other"), F.col("size").alias("length")).select("other", "length", F.explode(F.expr(
        f"filter(sequence(greatest(length - length DIV {PER_EDIT - 1} - 1, 0), length + length DIV {PER_EDIT - 1} + 1), size -> abs(size - length) <= {allowed})")).alias("size"))
    parts = reached.select("other", "size", F.explode(F.expr(f"sequence(0, {allowed})")).alias("piece")).select("other", "size", "piece", F.explode(F.expr(f"""array_distinct(transform(sequence(-({allowed}), {allowed}), shift ->
        substring(other, greatest(piece * size DIV ({allowed} + 1) + 1 + shift, 1), (piece + 1) * size DIV ({allowed} + 1) - piece * size DIV ({allowed} + 1))))""")).alias("part"))
    pairs = pieces.join(parts, ["size", "piece", "part"]).select("form", "other", F.expr(allowed).alias("allowed")).distinct()
    return pairs.withColumn("edits", F.levenshtein("form", "other")).where("edits <= allowed").drop("allowed")


def suggest_corrections(records: DataFrame, known: DataFrame, column: str = "country") -> DataFrame:
    """Spellings that are likely wrong, or for which a correction is known: spelling, records, suggestion, edits, mapped_to.

    Spellings are compared in lower case without spaces around them. The suggestion
    is the most frequent spelling that is more frequent than this one and at most a
    fifth of its length in edits away; it may itself have a suggestion. `known` has
    the columns from_country and to_country. Missing values, blanks and the placeholder are no spellings.
    """
    spellings = records.where(F.col(column).isNotNull() & (F.col(column) != PLACEHOLDER) & (F.trim(column) != "")).groupBy(F.col(column).alias("spelling")).agg(F.count(F.lit(1)).alias("records"))
    # Written out, as the counts are few and needed four times.
    spellings = spellings.withColumn("form", F.lower(F.trim("spelling"))).checkpoint()
    # The best spelling of each form: most records, then first in order.
    best = spellings.groupBy("form").agg(F.min(F.struct((-F.col("records")).alias("order"), "spelling")).alias("best"))
    links = close_forms(best.select("form")).join(best.withColumnRenamed("form", "other"), "other")
    nearest = links.groupBy("form").agg(F.min(F.struct("best.order", "best.spelling", "edits")).alias("found"))
    better = -F.col("found.order") > F.col("records")
    judged = spellings.join(nearest, "form").join(known.select(F.col("from_country").alias("spelling"), F.col("to_country").alias("mapped_to")), "spelling", "left")
    return judged.select(F.col("spelling").alias(column), "records", F.when(better, F.col("found.spelling")).alias("suggestion"), F.when(better, F.col("found.edits")).alias("edits"), "mapped_to").where("suggestion IS NOT NULL OR mapped_to IS NOT NULL")


COUNTRY_CORRECTIONS_SQL = """
WITH spellings AS (SELECT country, count(*) AS records, lower(trim(country, ' ')) AS form FROM hit_csv_rows
                   WHERE country <> 'None' AND trim(country, ' ') <> '' GROUP BY country),
ranked AS (SELECT a.country, b.country AS suggestion, levenshtein(a.form, b.form) AS edits,
                  row_number() OVER (PARTITION BY a.country ORDER BY b.records DESC, b.country) AS n
           FROM spellings a JOIN spellings b ON b.records > a.records AND 5 * levenshtein(a.form, b.form) <= length(a.form))
SELECT s.country, s.records, r.suggestion, CAST(r.edits AS INTEGER) AS edits, to_country AS mapped_to
FROM spellings s LEFT JOIN ranked r ON s.country = r.country AND r.n = 1 LEFT JOIN country_remap ON s.country = from_country
WHERE r.suggestion IS NOT NULL OR to_country IS NOT NULL
"""
