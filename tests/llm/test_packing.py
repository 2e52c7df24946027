"""Packing: exact round trips, bounds on the number of sequences, odd rows."""

from __future__ import annotations

import os
import random

import numpy as np
from viewtally.llm.packing import best_fit, drain, fewest_bins, pack_lengths, pack_pieces, token_pieces
from viewtally.llm.tokens import load_tokenizer

FOLDER = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, length string"


def test_documents_come_back_from_their_sequences(spark):
    draw = random.Random(1)
    texts = [" ".join(draw.choice("the of rain in Spain falls".split()) for _ in range(n)) for n in (0, 1, 30, 63, 64, 65, 500, 128)]
    rows = [(i, t, "x") for i, t in enumerate([*texts, None, *texts])] + [(3, texts[3], "x"), (None, "no id", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    pieces = token_pieces(docs, f"{FOLDER}/byte_bpe_50k.tiktoken", 64)
    packed = pack_pieces(pieces, 64).toPandas()
    assert packed.length.between(1, 64).all()
    for _, sequence in packed.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert sequence.offset.tolist() == [0, *np.cumsum(sequence.length)[:-1]]
        assert sequence.length.sum() <= 64
    tokenizer = load_tokenizer(f"{FOLDER}/byte_bpe_50k.json")
    for doc, text, _ in rows[: 2 * len(texts) + 1]:
        own = packed[packed.doc_id == doc].drop_duplicates("piece").sort_values("piece")
        ids = np.concatenate([np.frombuffer(b, "<u4") for b in own.ids]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert own.length.tolist()[1:] == [64] * (len(own) - 1)
        assert own.start.tolist() == [0, *np.cumsum(own.length)[:-1]]
    assert (packed.doc_id == 3).sum() == 2 and packed.doc_id.isna().sum() == 1
    assert token_pieces(docs.limit(0), f"{FOLDER}/byte_bpe_50k.tiktoken").count() == 0


def smallest_packing(sizes: list[int], capacity: int) -> int:
    """The fewest bins of any packing, by trying every bin for every item."""

    def place(at: int, fills: list[int]) -> int:
        if at == len(sizes):
            return len(fills)
        tries = [len(sizes)]
        for i in {f: i for i, f in enumerate(fills) if f + sizes[at] <= capacity}.values():
            tries.append(place(at + 1, [f + sizes[at] * (j == i) for j, f in enumerate(fills)]))
        return min([*tries, place(at + 1, [*fills, sizes[at]])])

    return place(0, [])


def test_packings_against_every_possible_one():
    draw, more = random.Random(4), 0
    for _ in range(60):
        sizes = np.array([draw.randint(1, 20) for _ in range(draw.randint(1, 8))])
        bins = pack_lengths(sizes, 20)
        assert np.bincount(bins, sizes).max() <= 20 and set(bins) == set(range(bins.max() + 1))
        least = smallest_packing(sizes.tolist(), 20)
        assert fewest_bins(sizes, 20) <= least <= bins.max() + 1
        more += bins.max() + 1 - least
    assert more <= 1


def test_search_empties_bins_that_best_fit_leaves():
    draw = np.random.default_rng(4)
    sizes = draw.integers(300, 380, 1000)  # made up: best fit puts two large or three small ones together
    start = np.array(best_fit(sorted(sizes.tolist(), reverse=True), 1024))
    found = drain(start, np.sort(sizes)[::-1], 1024)
    assert np.bincount(found, np.sort(sizes)[::-1]).max() <= 1024
    assert len(np.unique(found)) < 0.95 * (start.max() + 1)


def test_search_exchanges_to_empty_a_bin():
    sizes = np.array([6, 5, 4, 3, 2])  # made up: {6, 3} and {5, 4} and {2} become two full bins of 10
    assert len(np.unique(drain(np.array([0, 1, 1, 0, 2]), sizes, 10))) == 2


def test_columns_of_any_name_and_no_rows(spark):
    schema = "number long, part string, row string, length long, offset string"
    pieces = spark.createDataFrame([(7, "a", "b", 5, "old"), (7, "a", "b", 5, "old"), (None, None, None, 9, None)], schema)
    packed = pack_pieces(pieces, 10)
    assert packed.columns == ["number", "part", "row", "length", "sequence_id", "offset"]
    found = packed.collect()
    assert sorted((r.number or 0, r.part or "", r.row or "", r.length, r.offset) for r in found) == [
        (0, "", "", 9, 0), (7, "a", "b", 5, 0), (7, "a", "b", 5, 5)
    ]
    assert pack_pieces(pieces.limit(0), 10).count() == 0
