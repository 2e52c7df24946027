"""Fingerprints: equality, insertion and deletion, edits, likeness."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from viewtally.llm.fingerprints import combined, compare_edited, likeness, with_fingerprint

SCHEMA = "doc_id long, text string, lanes string"


def test_order_does_not_matter_and_paragraphs_come_and_go(spark):
    rows = [("a. b.\nc d\n", "c d\n", "a. b.\n"), ("c d\na. b.\n", "a. b.\n", "c d\n"), ("x\n" * 50, "x\n" * 49, "x\n")]
    frame = spark.createDataFrame(rows, "whole string, left string, right string")
    for name in ("whole", "left", "right"):
        frame = with_fingerprint(frame, name, f"{name}_lanes")
    found = frame.withColumn("sum", combined("left_lanes", "right_lanes")).withColumn("less", combined("whole_lanes", "left_lanes", "-")).collect()
    assert all(r["sum"] == r.whole_lanes and r.less == r.right_lanes for r in found)
    assert found[0].whole_lanes == found[1].whole_lanes != found[2].whole_lanes
    assert all(0 <= lane < 2**32 for r in found for lane in r.whole_lanes)


def test_edited_copies_and_next_documents(spark):
    draw = random.Random(6)
    texts = ["".join(f"{draw.random()} é🙂 {draw.random()}. " for _ in range(n)) for n in (40, 60, 50, 80, 1)]
    texts += [None, "", "no full stop " * 900, texts[0]]
    rows = [(i * 7 - 3, t, "x") for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in compare_edited(spark.createDataFrame(rows, SCHEMA).repartition(4)).withColumn("near", likeness("lanes", "edited_lanes")).withColumn("next", likeness("lanes", "next_lanes")).collect()}
    assert len(found) == len(rows)
    for place, (i, text, _) in enumerate(rows):
        text, following = text or "", texts[(place + 1) % len(texts)] or ""
        quarter = len(text) // 4
        assert found[i].edited == text[: len(text) - quarter] + following[:quarter]
        assert found[i].n_chars == len(text)
        assert (found[i].lanes == found[i].edited_lanes) == (found[i].edited == text)
    assert all(0.55 < found[i * 7 - 3].near < 0.95 for i in (0, 1, 2, 3, 7))
    assert all(found[i * 7 - 3].next < 0.4 for i in (0, 1, 2, 3))
    assert found[-3].lanes == found[rows[-1][0]].lanes and found[rows[-1][0]].next == 1


def test_missing_and_repeated_ids_and_no_rows(spark):
    rows = [(None, "abcd", ""), (1, "efgh", ""), (1, "efgh", ""), (2, "ijkl", "")]
    found = compare_edited(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.doc_id), r.edited) for r in found) == [("1", "efgi"), ("1", "efgi"), ("2", "ijke"), ("None", "abc")]
    assert compare_edited(spark.createDataFrame([], SCHEMA)).agg(F.count("*")).first()[0] == 0


def test_lanes_are_hashed_apart(spark):
    lanes = with_fingerprint(spark.createDataFrame([("a paragraph",)], "text string")).first().lanes
    hashed = spark.sql("SELECT transform(sequence(0, 7), i -> xxhash64(i, 'a paragraph') & 4294967295L)").first()[0]
    assert lanes[:8] == hashed and len(set(hashed)) == 8
