"""Spelling variants against a comparison of all words, odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from viewtally.llm import spelling
from viewtally.llm.spelling import LOWER, UPPER, spelling_variants

SCHEMA = "doc_id long, text string, word string"


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts: list) -> list[tuple]:
    runs = (run for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = Counter(run.translate(str.maketrans(UPPER, LOWER)) for run in runs)
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best and counts[best] >= 10 * counts[word] else None
    rows = []
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        rows.append((word, forms[word], root, counts[word], len(near[word]), counts.get(forms[word])))
    return sorted(rows)


@pytest.mark.parametrize("cell_words", [3, 20_000])
def test_against_all_pairs(spark, monkeypatch, cell_words):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell_words)
    monkeypatch.setattr(spelling, "TASK_WORDS", 50)
    draw = random.Random(6)
    known = ["".join(draw.choice("abcdeé") for _ in range(draw.randint(7, 9))) for _ in range(25)]
    texts = [None, "", "123 ...", "short words only", "Ñandúes ñandúes Ñandúes × ÷×÷×÷×÷ ÷×÷×÷×÷", "a" * 3000 + " " + "a" * 3000 + " " + "a" * 2999 + "b " + "a" * 2999 + "b"]
    for word in known:
        for n in (200, 20, 2):  # a chain of ever rarer spellings
            texts.append(" ".join([word.title(), word][i % 2] for i in range(n)))
            at = draw.randrange(len(word))
            word = draw.choice([word[:at] + word[at + 1 :], word[:at] + "x" + word[at:], word[:at] + "y" + word[at + 1 :]])
    rows = [(i, text, "x") for i, text in enumerate([*texts, texts[-1]])]
    found = spelling_variants(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found)) == expected([text for _, text, _ in rows])
    assert any(row.form and row.root != row.form for row in found)


def test_no_rows(spark):
    assert spelling_variants(spark.createDataFrame([], SCHEMA)).collect() == []
