"""Repeated passages against a brute-force version, on invented texts."""

from __future__ import annotations

import random

from viewtally.llm.sentences import SENTENCE, cut_text, remove_repeated_sentences

SCHEMA = "doc_id long, text string, run string, n_removed string"


def brute_force(rows, sentences=2, words=20):
    cut = {i: SENTENCE.findall(t or "") for i, t, *_ in rows}
    seen, gone = {}, {i: set() for i in cut}
    for i in sorted(cut):
        own, runs = cut[i], set()
        for a in range(len(own)):
            for b in range(a + sentences, len(own) + 1):
                if sum(len(s.split()) for s in own[a:b]) >= words:
                    runs.add((a, b))
                    break
        for b in range(len(own), 0, -1):
            for a in range(b - sentences, -1, -1):
                if sum(len(s.split()) for s in own[a:b]) >= words:
                    runs.add((a, b))
                    break
        for a, b in sorted(runs, key=lambda r: (r[0], r[1] - r[0])):
            if seen.setdefault(tuple(s.strip().lower() for s in own[a:b]), (i, a, b)) != (i, a, b):
                gone[i] |= {*range(a, b)}
    return cut, gone


def test_removal_equals_brute_force(spark):
    draw = random.Random(8)

    def sentence():
        return " ".join(draw.choice("abcdefghij") + str(draw.randint(0, 99)) for _ in range(draw.randint(1, 14))) + draw.choice(". ! ?\n".split(" "))

    passages = [[sentence() for _ in range(9)] for _ in range(4)]
    rows = []
    for i in range(60):
        own = [sentence() for _ in range(draw.randint(0, 12))]
        if i % 2:
            own[len(own) // 2 : len(own) // 2] = draw.choice(passages)
        rows.append((i, " ".join(own), "x", "x"))
    rows += [(70, None, "", ""), (71, "", "", ""), (72, rows[1][1], "", ""), (73, " . \n\n ! ", "", ""), (74, "The end. " * 40, "", "")]
    cut, gone = brute_force(rows)
    found = {r.doc_id: r for r in remove_repeated_sentences(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows) and found[72].text == "" and found[70].text is None
    for i, text, *_ in rows:
        left = "".join(s for place, s in enumerate(cut[i]) if place not in gone[i]).strip()
        assert (found[i].n_sentences, found[i].n_removed) == (len(cut[i]), len(gone[i]))
        assert found[i].text == (left if gone[i] else text)


def test_missing_and_repeated_ids(spark):
    text = "One two three four five six seven eight nine ten. One two three four five six seven eight nine ten eleven. "
    rows = [(None, text, "", ""), (2, text, "", ""), (2, text, "", ""), (3, text, "", "")]
    found = remove_repeated_sentences(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.doc_id), r.n_removed) for r in found) == [("2", 0), ("2", 0), ("3", 3), ("None", 0)]
    assert remove_repeated_sentences(spark.createDataFrame([], SCHEMA)).collect() == []


def test_passages_of_over_50_words_go_wherever_they_stand(spark):
    draw = random.Random(6)

    def words(count, signs=("",)):
        return [f"{draw.choice('abcdefgh')}{draw.randint(0, 9999)}{draw.choice(signs)}" for _ in range(count)]

    rows, copies = [], 150
    for i in range(copies):
        passage = words(51, ("",) * draw.choice([1, 9, 30, 99]) + (".",) * (i % 3 > 0))
        for copy in (0, 1):
            text = " ".join(words(draw.randint(0, 40)) + passage + words(draw.randint(0, 40)))
            assert "".join(cut_text(text)) == text
            rows.append((copies * copy + i, text, "", ""))
    han = ["".join(chr(draw.randint(0x4E00, 0x9FA0)) for _ in range(size)) for size in (30, 25, 60)]
    rows += [(1000, f"{han[0]}\u3002{han[1]}\u3002", "", ""), (1001, f"{han[0]}\u3002{han[1]}\u3002", "", "")]
    rows += [(1002, han[2], "", ""), (1003, han[2], "", "")]
    found = {r.doc_id: r for r in remove_repeated_sentences(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [i for i in range(copies) if found[i].n_removed] == []
    assert [i for i in range(copies, 2 * copies) if not found[i].n_removed] == []
    assert [found[i].text == "" for i in range(1000, 1004)] == [False, True, False, True]
