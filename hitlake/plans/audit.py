"""Audits of the ingest: what the topic held, what failed to type, what was set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlake.functions.parsing import parse_typed
from hitlake.functions.predicates import has_value_sql, sql_string
from hitlake.operators.messages import CORRUPT_FLAG, JSON_READ_OPTIONS, conform_types, decode_messages, value_digest
from hitlake.schema import FIELD_NAMES, FIELD_TYPES, PLACEHOLDER, TYPED_FIELDS


def ingest_audit(messages: DataFrame) -> DataFrame:
    """One row accounting for every message: corrupt, placeholders, written, repeated.

    ``repeated`` counts messages whose payload bytes equal an earlier one's,
    so ``messages - repeated`` is the number of distinct payloads (all NULL
    payloads are one). Payloads are compared through a fixed-size digest, so
    the single shuffle moves 40 bytes per distinct payload and task.
    """
    decoded = decode_messages(messages, keep=("value",))
    typed = conform_types(decoded)
    filled = F.expr(has_value_sql([(c, c not in TYPED_FIELDS) for c in FIELD_NAMES], PLACEHOLDER))
    corrupt = F.col(CORRUPT_FLAG)
    flags = typed.select(
        corrupt.cast("long").alias("_c"),
        (~corrupt & ~filled).cast("long").alias("_p"),
        value_digest(F.col("value")).alias("_k"),
        F.col("value").isNull().cast("long").alias("_null"),
    )
    totals = flags.agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum("_c"), F.lit(0)).alias("corrupt"),
        F.coalesce(F.sum("_p"), F.lit(0)).alias("placeholders"),
        (F.count_distinct("_k") + F.coalesce(F.max("_null"), F.lit(0))).alias("_distinct"),
    )
    return totals.select(
        "messages", "corrupt", "placeholders",
        (F.col("messages") - F.col("corrupt") - F.col("placeholders")).alias("written"),
        (F.col("messages") - F.col("_distinct")).alias("repeated"),
    )


def conform_failures(messages: DataFrame) -> DataFrame:
    """Per non-text hit field: messages whose text was present but did not fit the type.

    One row per field, zero counts included; a single pass over the messages.
    """
    decoded = decode_messages(messages, keep=())
    ok = ~F.col(CORRUPT_FLAG)
    sums = []
    for name in TYPED_FIELDS:
        text = F.col(name)
        failed = ok & text.isNotNull() & (text != F.lit("")) & parse_typed(text, FIELD_TYPES[name]).isNull()
        sums.append(F.coalesce(F.sum(failed.cast("long")), F.lit(0)).alias(name))
    wide = decoded.agg(*sums)
    return wide.unpivot([], list(TYPED_FIELDS), "field", "failures")


def corrupt_messages(messages: DataFrame) -> DataFrame:
    """The messages whose payload cannot be parsed, unchanged: partition, offset, timestamp, value."""
    decoded = decode_messages(messages, keep=("partition", "offset", "timestamp", "value"))
    return decoded.where(F.col(CORRUPT_FLAG)).select("partition", "offset", "timestamp", "value")


def unexpected_keys(messages: DataFrame) -> DataFrame:
    """Keys of message payloads that are no hit field: key, type of value, number of messages, and the field meant.

    Only keys of the outermost object count, and of a repeated key only the last
    value. ``type`` is string, number, boolean, null, object or array. ``field``
    is the hit field that equals the key when case is ignored. Corrupt messages
    are left out.
    """
    text = F.make_valid_utf8(F.col("value").cast("string"))
    valid = decode_messages(messages, keep=("value",)).where(~F.col(CORRUPT_FLAG)).select(
        F.from_json(text, "map<string, variant>", JSON_READ_OPTIONS).alias("values"))
    known = ", ".join(sql_string(name) for name in FIELD_NAMES)
    last = F.expr(f"filter(transform(map_keys(values), (k, i) -> struct(k AS key, i AS i)), x -> x.key NOT IN ({known}) AND NOT array_contains(slice(map_keys(values), x.i + 2, size(values)), x.key))")
    found = valid.select("values", F.explode(last).alias("x")).select("x.key", F.schema_of_variant(F.get(F.map_values("values"), F.col("x.i"))).alias("kind"))
    names = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}
    kind = F.when(F.col("kind").startswith("OBJECT"), "object").when(F.col("kind").startswith("ARRAY"), "array")
    for schema, name in names.items():
        kind = kind.when(F.col("kind") == schema, name)
    counts = found.groupBy("key", F.coalesce(kind.when(F.col("kind").isNotNull(), "number"), F.lit("null")).alias("type")).agg(F.count(F.lit(1)).alias("messages"))
    field = F.create_map(*(F.lit(part) for name in FIELD_NAMES for part in (name.lower(), name)))
    return counts.select("key", "type", "messages", F.element_at(field, F.lower("key")).alias("field"))
