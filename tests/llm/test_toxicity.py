"""Toxicity scores on made-up texts: labels of whole texts are enough to find the sentences to blame."""

from __future__ import annotations

import random

from viewtally.llm.toxicity import score_toxicity, train_on

WORDS = "river stone garden letter window market winter bridge music paper silver forest".split()
INSULTS = "snarfle grobbish vlorkhead".split()  # invented, so that the test carries no real insult


def texts(count, seed):
    draw = random.Random(seed)
    for number in range(count):
        sentences = [[draw.choice(WORDS) for _ in range(8)] for _ in range(5)]
        if toxic := number % 4 == 0:
            sentences[2][3] = draw.choice(INSULTS)
        yield number + 1_000 * seed, " ".join(" ".join(s) + "." for s in sentences), int(toxic)


def test_held_out_texts_and_their_offending_sentences(spark):
    known = spark.createDataFrame(list(texts(400, 1)), "doc_id long, text string, toxic int")
    fresh = spark.createDataFrame(list(texts(100, 2)), "doc_id long, text string, toxic int")
    model = train_on(known, known.select("doc_id", "toxic"))
    for row in score_toxicity(fresh, model).collect():
        assert (row.score >= 0.3) == (row.toxic == 1)
        assert [(s.first_word, s.n_words) for s in row.offending] == ([(16, 8)] if row.toxic else [])


def test_odd_rows_score_low_and_stay(spark):
    known = spark.createDataFrame(list(texts(100, 1)), "doc_id long, text string, toxic int")
    model = train_on(known, known.select("doc_id", "toxic"))
    odd = [(1, None, 9.0), (1, "", 9.0), (None, " \n ", None), (2, "stone " * 200_000, 1.0), (2, "stone " * 200_000, 1.0)]
    rows = score_toxicity(spark.createDataFrame(odd, "doc_id long, text string, score double"), model).collect()
    assert len(rows) == len(odd)
    assert all(0 <= row.score < 0.3 for row in rows)
    assert score_toxicity(known.limit(0), model).count() == 0


def test_without_labels_nothing_is_toxic(spark):
    known = spark.createDataFrame(list(texts(20, 1)), "doc_id long, text string, toxic int")
    model = train_on(known, known.select("doc_id", "toxic").limit(0))
    assert score_toxicity(known, model).where("score >= 0.3").count() == 0
