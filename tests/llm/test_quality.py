"""Text statistics against a brute-force version, and line rules on invented lines."""

from __future__ import annotations

import random
import re

from viewtally.llm.quality import clean_lines

SCHEMA = "doc_id long, text string, words string, kept string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def statistics(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (
        len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len({*lines}), len(covered), failed,
    )


def test_statistics_equal_brute_force(spark):
    draw = random.Random(9)
    texts = [None, "", " ", "\n \n", "a", "a b", "a b c", "a a a a", "x " * 300, "\x1c é\xa0ü <|b|>\r\n<|b|>\r\n", "🙂 a🙂"]
    texts += ["".join(draw.choice(["a", "b", "c", "dd", "é"]) + draw.choice(" \n\t ") for _ in range(n)) for n in range(3, 120, 4)]
    rows = [(i, t, "x", "x") for i, t in enumerate(texts)]
    for r in clean_lines(spark.createDataFrame(rows, SCHEMA)).collect():
        found = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        assert found == statistics(texts[r.doc_id]), texts[r.doc_id]
        assert not (r.kept and r.base_failed)
    assert clean_lines(spark.createDataFrame([], SCHEMA)).collect() == []


def test_line_rules(spark):
    good = " ".join(f"word{i}," for i in range(60)) + " end."
    bad = ["Home | News | Sport | About | Contact.", "All rights reserved.", "$$$ buy%%% now### ***.", "no end to this line here"]
    rows = [(1, "\n".join([good, *bad]), "", ""), (2, "\n".join([good, *(" ".join([b] * 40) for b in bad)]), "", ""), (3, good, "", "")]
    found = {r.doc_id: r for r in clean_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[1].cleaned == found[2].cleaned == found[3].cleaned == good
    assert (found[1].kept, found[2].kept, found[3].kept) == (True, False, True)
