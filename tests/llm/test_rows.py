"""How Python workers are given their rows."""

import pyarrow as pa

from hitlake.llm.near_duplicates import near_duplicate_groups
from hitlake.llm.rows import SLICE, in_slices


def test_functions_get_few_rows_at_once_and_lose_none():
    sizes = []

    def run(batches):
        for batch in batches:
            sizes.append(len(batch))
            yield batch

    batches = [pa.record_batch({"n": list(range(2 * SLICE + 1))}), pa.record_batch({"n": pa.array([], pa.int64())}), pa.record_batch({"n": [7]})]
    found = [n for batch in in_slices(run)(iter(batches)) for n in batch.column(0).to_pylist()]
    assert found == [*range(2 * SLICE + 1), 7]
    assert sizes == [SLICE, SLICE, 1, 1]


def test_free_memory_goes_back_after_the_last_row(monkeypatch):
    released = []

    class Pool:
        def release_unused(self):
            released.append(True)

    monkeypatch.setattr(pa, "default_memory_pool", Pool)
    found = in_slices(lambda batches: batches)(iter([pa.record_batch({"n": [1]})]))
    next(found)
    assert not released
    assert not list(found) and released


def test_signatures_of_many_documents_are_made_a_few_at_a_time(spark, monkeypatch):
    asked = []
    frame = type(spark.range(1))
    plain = frame.mapInArrow

    def watched(rows, function, *args, **named):
        asked.append(function.__qualname__)
        return plain(rows, function, *args, **named)

    monkeypatch.setattr(frame, "mapInArrow", watched)
    docs = spark.createDataFrame([(1, "one two three four five six"), (2, "one two three four five six")], "doc_id bigint, text string")
    assert {r.component_id for r in near_duplicate_groups(docs).collect()} == {1}
    assert asked and all(name.startswith("in_slices") for name in asked)
