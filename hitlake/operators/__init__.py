"""DataFrame operators: message codec, cleaning and relational building blocks.

Each operator takes a DataFrame and returns a DataFrame, works on batch and
streaming input alike unless its docstring says otherwise, and starts no job.
"""

from hitlake.operators.cleaning import (
    blank_to_null,
    drop_placeholder_rows,
    fill_null_strings,
    keep_first,
    remap_values,
    with_minutes,
)
from hitlake.operators.messages import conform_types, decode_messages, encode_messages, value_digest
from hitlake.operators.relational import (
    count_rows,
    count_unique,
    count_unique_approx,
    distinct_keys,
    page_hits,
    project,
    sort_desc,
    top_k,
    top_ranked,
)

__all__ = [
    "blank_to_null",
    "conform_types",
    "count_rows",
    "count_unique",
    "count_unique_approx",
    "decode_messages",
    "distinct_keys",
    "drop_placeholder_rows",
    "encode_messages",
    "fill_null_strings",
    "keep_first",
    "page_hits",
    "project",
    "remap_values",
    "sort_desc",
    "top_k",
    "top_ranked",
    "value_digest",
    "with_minutes",
]
