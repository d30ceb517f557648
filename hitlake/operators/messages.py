"""The message codec: rows to JSON payloads and back, then to typed hits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hitlake.functions.parsing import parse_typed
from hitlake.functions.predicates import sql_identifier
from hitlake.schema import FIELD_TYPES, TEXT_SCHEMA

# White space JSON allows around values.
JSON_SPACE = " \t\n\r"
CORRUPT_FLAG = "is_corrupt"
_END_KEY = "_payload_digest"

# Only what the JSON standard allows is read.
JSON_READ_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Options for writing JSON: keep NULL fields as null, and write instants as
# ISO-8601 in UTC whatever the session time zone is.
JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}


def encode_messages(df: DataFrame, columns: Sequence[str] | None = None,
                    keep: Sequence[str] = (), name: str = "value") -> DataFrame:
    """Turn each row into one JSON object in ``name``, one key per column.

    NULL values stay as JSON null, so every key is present. ``columns`` defaults
    to every column not listed in ``keep``; ``keep`` columns are carried beside
    the payload and are not keys of the object.
    """
    cols = list(columns) if columns is not None else [c for c in df.columns if c not in keep]
    payload = F.to_json(F.struct(*[F.col(c) for c in cols]), JSON_WRITE_OPTIONS)
    return df.select(*[F.col(k) for k in keep], payload.alias(name))


def _payload_text(value: Column) -> Column:
    # Binary payloads are read as UTF-8 with invalid bytes replaced by U+FFFD.
    return F.make_valid_utf8(value.cast(T.StringType()))


def decode_messages(df: DataFrame, keep: Sequence[str] = ("partition", "offset"),
                    value: str = "value", schema: T.StructType = TEXT_SCHEMA) -> DataFrame:
    """Parse each payload into the fields of ``schema`` as text, flagging bad payloads.

    Output: ``keep`` columns, ``is_corrupt``, then the fields. A payload is
    corrupt when it is NULL, empty or blank, not valid JSON, or JSON but not an
    object; its fields are then all NULL. Keys match field names exactly and
    case-sensitively; other keys are ignored. A JSON number keeps its text.

    The parse runs once per row: the parsed struct is wrapped in a one-element
    array and inlined, so the optimizer cannot copy ``from_json`` into every
    field reference when a filter is pushed below this projection.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    text = _payload_text(F.col(value))
    # Spark's reader stops after the first JSON value. As the first of two elements
    # of an array the payload must be a single value, and an object must end the
    # text. The second holds the payload's digest, which no payload can hold itself,
    # so that one that closes the array is found out.
    digest = F.sha2(text, 256)
    listed = F.concat(F.lit("["), text, F.lit(f',{{"{_END_KEY}":"'), digest, F.lit('"}]'))
    parsed = F.from_json(listed, T.ArrayType(T.StructType([*text_schema.fields, T.StructField(_END_KEY, T.StringType(), True)])), JSON_READ_OPTIONS)
    closed = F.rtrim(text, F.lit(JSON_SPACE)).endswith("}")
    once = df.select(*[F.col(k) for k in keep],
                     F.inline(F.array(F.struct(parsed.alias("_m"), closed.alias("_closed"), digest.alias("_digest")))))
    # The output projection goes to the JVM as one list of SQL expressions.
    corrupt = f"(_m IS NULL OR size(_m) != 2 OR get(_m, 0) IS NULL OR NOT _closed OR NOT get(_m, 1).{_END_KEY} <=> _digest)"
    fields = [f"CASE WHEN NOT {corrupt} THEN get(_m, 0).{sql_identifier(f.name)} END AS {sql_identifier(f.name)}"
              for f in text_schema.fields]
    return once.selectExpr(*[sql_identifier(k) for k in keep], f"{corrupt} AS {CORRUPT_FLAG}", *fields)


def conform_types(df: DataFrame, types: dict[str, T.DataType] | T.StructType | None = None) -> DataFrame:
    """Give each hit field its declared type; text that does not fit becomes NULL.

    ``types`` maps field names to types, or is a schema; it defaults to the
    hit schema. Other columns pass through unchanged, in place.
    """
    if isinstance(types, T.StructType):
        types = {f.name: f.dataType for f in types.fields}
    types = types or FIELD_TYPES
    return df.select(*[parse_typed(F.col(c), types[c]).alias(c) if c in types else F.col(c)
                       for c in df.columns])


def value_digest(value: Column | str = "value") -> Column:
    """A fixed-size key for a payload: its SHA-256 digest and byte length.

    Used instead of the payload itself to group and deduplicate messages, so a
    shuffle or state store holds 40 bytes per message rather than the whole
    payload. NULL payloads share a NULL key; empty payloads share one key.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.when(v.isNotNull(), F.concat(F.unhex(F.sha2(v, 256)), F.unhex(F.lpad(F.hex(F.length(v)), 16, "0"))))


__all__ = ["CORRUPT_FLAG", "conform_types", "decode_messages", "encode_messages",
           "value_digest"]
