"""Sharding: every row once, equal shards, gapless slots, a shuffled order."""

from __future__ import annotations

from viewtally.llm.sharding import shuffle_into_shards, write_shards

SCHEMA = "doc_id long, text string, slot string"


def test_rows_are_dealt_evenly_and_completely(spark, scratch):
    rows = [(i, f"text {i}", "x") for i in range(1003)] + [(None, None, None), (5, "text 5", "x"), (5, "text 5", "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    for shards in (1, 7, 40):
        found = shuffle_into_shards(docs, "doc_id", shards, bucket_bytes=3000).collect()
        assert sorted((r.doc_id is None, r.doc_id or 0, r.text) for r in found) == sorted((i is None, i or 0, t) for i, t, _ in rows)
        slots = {k: sorted(r.slot for r in found if r.shard == k) for k in range(shards)}
        assert all(own == list(range(len(own))) for own in slots.values())
        assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = shuffle_into_shards(docs, "doc_id", 40, bucket_bytes=3000).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, found))
    order = [r.doc_id for r in sorted(found, key=lambda r: (r.shard, r.slot)) if r.doc_id is not None]
    assert 300 < sum(a < b for a, b in zip(order, order[1:], strict=False)) < 700
    write_shards(docs, f"{scratch}/shards", "doc_id", 40, bucket_bytes=3000)
    written = spark.read.parquet(f"{scratch}/shards").select(*found[0].__fields__).collect()
    assert sorted(map(repr, written)) == sorted(map(repr, found))


def test_few_and_no_rows(spark):
    found = shuffle_into_shards(spark.createDataFrame([(1, "a", ""), (2, "b", "")], SCHEMA), "doc_id").collect()
    assert [r.slot for r in found] == [0, 0] and len({r.shard for r in found}) == 2
    assert shuffle_into_shards(spark.createDataFrame([], SCHEMA), "doc_id").collect() == []


def test_rows_without_a_key_spread_and_columns_keep_their_names(spark):
    rows = [(None, f"text {i}", {"a": i}, "b") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, places map<string,int>, bucket string")
    found = shuffle_into_shards(docs, "doc_id", 8, bucket_bytes=1000)
    assert found.columns == ["doc_id", "text", "places", "bucket", "shard", "slot"]
    kept = found.collect()
    assert {(r.text, r.places["a"], r.bucket) for r in kept} == {(t, m["a"], b) for _, t, m, b in rows}
    assert {(r.shard, r.slot) for r in kept} == {(shard, slot) for shard in range(8) for slot in range(50)}
