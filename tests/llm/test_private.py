"""Personal data: patterns against plain expressions, slopes against differences, added spans.

All addresses and numbers here are made up.
"""

from __future__ import annotations

import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from viewtally.llm.private import WINDOW, draw_windows, find_private, loosened, mask_private, pattern_spans, plausible, run_together, tagged_spans, train_tagger
from viewtally.llm.tagger import Tagger

PLAIN = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
]


def plain_spans(text):
    found = []
    for kind, pattern in enumerate(PLAIN):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            double = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            good = [
                True, all(int(p) < 256 for p in m.group().split(".") if kind == 1),
                14 <= len(digits) <= 19 and sum(d - 9 if d > 9 else d for d in double) % 10 == 0, 10 <= len(digits) <= 15,
            ]
            if good[kind]:
                found.append((m.start(), kind, m.end()))
    return sorted(found)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(["a", "b.c", "@", "x@y.de", ".", "1.2.3.4", "255", "0", "4111 1111 1111 1111", "-", " ", "+", "+1 (234) 555-0199", "é", "\n", "("]), max_size=25))
def test_patterns_equal_plain_expressions(parts):
    assert pattern_spans("".join(parts)) == plain_spans("".join(parts))


def test_long_runs_take_linear_time():
    for run in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "+1" * 150_000, "@" * 300_000):
        pattern_spans(run + "@")


def test_slopes_equal_differences():
    draw = np.random.default_rng(2)
    tagger = Tagger(5, hidden=3)
    tagger.weights = {k: v.astype(np.float64) for k, v in tagger.weights.items()}
    codes, labels = draw.integers(0, 90, (4, 7)), draw.integers(0, 5, (4, 7))
    _, slopes = tagger.slopes(codes, labels)
    for name, weight in tagger.weights.items():
        place = np.unravel_index(np.abs(slopes[name]).argmax(), weight.shape)
        value, losses = weight[place], []
        for change in (0.01, -0.01):
            weight[place] = value + change
            losses.append(tagger.slopes(codes, labels)[0])
        weight[place] = value
        assert np.isclose((losses[0] - losses[1]) / 0.02, slopes[name][place], rtol=0.02, atol=1e-4), name


def test_phone_numbers_without_country_code_may_have_any_form():
    forms = {
        "+44 20 7946 0958": "20 7946 0958", "+1 555-123-4567": "555-123-4567", "+1-555-123-4567": "555-123-4567",
        "+1 (555) 123-4567": "(555) 123-4567", "+33 1 99 00 12 34": "1 99 00 12 34", "+49 30 123456": "30 123456",
        "+1 5551234567": "5551234567",
    }
    for whole, short in forms.items():
        text = f"call {whole} now"
        assert loosened(text, pattern_spans(text)) == (f"call {short} now", [(5, 3, 5 + len(short))])
        assert plausible(f"call {short} now", (5, 3, 5 + len(short))), short
    for other in ("2024-01-15", "15.01.2024", "1914-1918", "123 456", "3.14159"):
        assert not plausible(f"call {other} now", (5, 3, 5 + len(other))), other


def test_drawn_windows_are_distinct_and_hold_every_kind():
    draw = np.random.default_rng(4)
    windows = np.zeros((9000, 2 * WINDOW), np.uint8)
    windows[:, :WINDOW] = draw.integers(0, 90, (9000, WINDOW))
    windows[:3, WINDOW], windows[3:900, WINDOW + 5] = 1, 7
    windows[5000:] = windows[[1, 4, 2000, 2001] * 1000]
    drawn = draw_windows(windows)
    assert len(np.unique(drawn, axis=0)) == len(drawn)
    assert [(drawn[:, WINDOW:] == label).any(axis=1).sum() for label in (1, 7)] == [3, 200] and len(drawn) == 603
    parts = [draw_windows(part) for part in np.array_split(draw.permutation(windows), 7)]
    assert (draw_windows(np.concatenate(parts)) == drawn).all()
    assert draw_windows(windows[:0]).shape == (0, 2 * WINDOW)


def test_rare_spans_are_learned_among_many_plain_numbers(spark):
    texts = [f"In {1000 + i % 900} there were {i} of them" for i in range(6000)] + ["Write to me@host.example.com"]
    assert train_tagger(spark.createDataFrame([(t,) for t in texts], "text string")) is not None


def sample(draw, form):
    words = " ".join(draw.choice("the of rain in Spain falls".split()) for _ in range(draw.randint(3, 30)))
    digits = [str(draw.randint(0, 9)) for _ in range(10)]
    forms = {
        "mail": f"{draw.choice('abcd')}{draw.choice('xyz')}.{draw.randint(1, 99)}@mail{draw.randint(1, 9)}.example.com",
        "phone": f"+1 ({''.join(digits[:3])}) {''.join(digits[3:6])}-{''.join(digits[6:])}",
        "ip": f"192.0.2.{draw.randint(1, 254)}", "none": f"id{draw.randint(10, 9999)}",
    }
    forms["short phone"] = forms["phone"].split(" ", 1)[1]
    return f"{words} {forms[form]} {words}", forms[form]


def test_tagger_adds_looser_forms_and_spares_clean_texts(spark):
    draw = random.Random(5)
    texts = [sample(draw, draw.choice(["mail", "phone", "ip", "none"]))[0] for _ in range(300)]
    tagger = train_tagger(spark.createDataFrame([(t,) for t in texts], "text string"))
    held = [sample(draw, "short phone") for _ in range(40)]
    found = tagged_spans([t for t, _ in held], tagger)
    right = sum(any(t[a:b] == phone and kind == 3 for a, kind, b in spans) for (t, phone), spans in zip(held, found, strict=True))
    assert right >= 36
    rows = [
        (1, held[0][0], "x"), (2, sample(draw, "none")[0], "x"), (3, None, None), (4, "", "x"),
        (5, "é " * 200 + "me@host.example.com, 192.0.2.7", "x"), (5, "rain", "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id int, text string, private string")
    spans = find_private(docs, tagger)
    masked = [r.text for r in mask_private(spans).orderBy("doc_id", "text").collect()]
    assert masked == [
        held[0][0].replace(held[0][1], "[phone]"), rows[1][1], None, "", "rain", "é " * 200 + "[email], [ip]",
    ]
    assert find_private(docs.limit(0), tagger).collect() == []
    assert train_tagger(docs.where("doc_id = 4")) is None


def test_numbers_that_the_pattern_runs_past_can_be_tagged():
    text = "call +1 (234) 555-0199 4111 1111 1111 1111 now"  # made up: the phone pattern runs on into the card
    assert pattern_spans(text) == []
    assert plausible(text, (5, 3, 22)) and plausible(text, (23, 2, 42))
    assert not plausible(text, (5, 3, 42)) and not plausible(text, (5, 3, 20))


def test_numbers_run_together_keep_their_own_spans():
    text = "a +1 (234) 555-0199 b x@y.de"
    joined, spans = run_together(text, pattern_spans(text))
    assert joined == "a +1 (234) 555-0199 (234) 555-0199 b x@y.de"
    assert [joined[start:end] for start, _, end in spans] == ["+1 (234) 555-0199", "(234) 555-0199", "x@y.de"]
