"""Personal data in texts: e-mail and network addresses, card and phone numbers.

Fixed patterns find the regular forms. A character tagger (``tagger.py``), trained on the spans
that the patterns find and on looser ways to write them, adds what the patterns miss. It reads
overlapping windows over the whole text; each character keeps the label from the window in which
it lies most central, and spans are put together from the labels of the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from viewtally.llm.tagger import PADDING, Tagger, character_codes
from viewtally.llm.words import mix, schema_text, slices

KINDS = ("email", "ip", "card", "phone")
#: Any span has one of these characters; windows without them hold no span.
SIGNS = r"[0-9@]"
WINDOW, STEP = 96, 48
#: Distinct windows, at most, that a tagger is trained on: for each kind of span, and without one.
SPAN_WINDOWS, PLAIN_WINDOWS = 200, 400
#: Tasks that thin out the windows of all others.
DRAWING_TASKS = 8
SPANS = "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"

# Each pattern starts at the first character of a run, so that no run is read again from within.
AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
COUNTRY_CODE = re.compile(r"\+[0-9]{1,3}[ .-]+")
LOCAL_PHONE = re.compile(r"\(?[0-9][ ().0-9-]+[0-9]")
YEAR = "(?:1[0-9]|20)[0-9][0-9]"
DATE = re.compile(rf"{YEAR}([./-])[0-9]{{1,2}}\1[0-9]{{1,2}}|[0-9]{{1,2}}([./-])[0-9]{{1,2}}\2{YEAR}|{YEAR} ?- ?{YEAR}")

Span = tuple[int, int, int]  # start, place in KINDS, end


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def digits_of(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def fits(kind: int, found: str) -> bool:
    """Whether a stretch of text holds what its kind needs."""
    digits = digits_of(found)
    if kind == 0:
        return "@" in found
    if kind == 1:
        return all(int(part) <= 255 if len(part) < 5 else not part.strip("0") or int(part[-9:]) <= 255 and not part[:-9].strip("0") for part in found.split("."))
    return 14 <= len(digits) <= 19 and luhn(digits) if kind == 2 else 10 <= len(digits) <= 15


def local_phone(found: str) -> bool:
    """Whether a stretch of text can be a phone number without country code.

    Brackets and separators are free, down to none. Seven digits are left of the shortest number
    with a country code of three. Dates and spans of years are no phone numbers.
    """
    return LOCAL_PHONE.fullmatch(found) is not None and 7 <= len(digits_of(found)) <= 14 and not DATE.fullmatch(found)


def emails(text: str) -> Iterator[Span]:
    free = 0
    for match in AT_DOMAIN.finditer(text):
        start = match.start()
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        if start < match.start():
            yield start, 0, match.end()
            free = match.end()


def pattern_spans(text: str) -> list[Span]:
    """The spans of regular form, by start and then kind; those of one kind do not overlap."""
    if not re.search(SIGNS, text):
        return []
    found = list(emails(text))
    for kind, pattern in ((1, IP), (2, CARD), (3, PHONE)):
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if fits(kind, m.group())]
    return sorted(found)


def window_codes(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Starts and characters of the windows of a text that hold a sign."""
    codes = character_codes(text)
    signs = np.array([m.start() for m in re.finditer(SIGNS, text)], np.int64)
    last = max(0, -(-(len(codes) - WINDOW) // STEP))
    numbers = np.unique(np.concatenate([signs // STEP, signs // STEP - 1]))
    starts = np.unique(np.clip(numbers, 0, last)) * STEP
    padded = np.concatenate([codes, np.full(WINDOW + STEP, PADDING)])
    return starts, padded[starts[:, None] + np.arange(WINDOW)]


def span_labels(length: int, spans: list[Span]) -> np.ndarray:
    labels = np.zeros(length + WINDOW + STEP, np.int64)
    for start, kind, end in reversed(spans):
        labels[start:end], labels[start] = 2 * kind + 2, 2 * kind + 1
    return labels


def loosened(text: str, spans: list[Span]) -> tuple[str, list[Span]]:
    """The text with its spans in looser forms: ``name @ host`` and phone numbers without country code."""
    parts, moved, at, size = [], [], 0, 0
    for start, kind, end in spans:
        if start < at:
            continue
        found = text[start:end]
        if kind == 0:
            found = found.replace("@", " @ ")
        elif kind == 3 and local_phone(short := COUNTRY_CODE.sub("", found, count=1)):
            found = short
        size += start - at
        moved.append((size, kind, size + len(found)))
        size += len(found)
        parts += [text[at:start], found]
        at = end
    return "".join([*parts, text[at:]]), moved


def run_together(text: str, spans: list[Span]) -> tuple[str, list[Span]]:
    """The text with every phone number followed by another number, on which the pattern would run on."""
    parts, moved, at, size = [], [], 0, 0
    for start, kind, end in spans:
        if start < at:
            continue
        size += end - at
        moved.append((size - end + start, kind, size))
        parts.append(text[at:end])
        at = end
        if kind == 3:
            short = COUNTRY_CODE.sub("", text[start:end], count=1)
            parts += [" ", short]
            moved.append((size + 1, kind, size + 1 + len(short)))
            size += 1 + len(short)
    return "".join([*parts, text[at:]]), moved


def draw_windows(windows: np.ndarray) -> np.ndarray:
    """Some distinct rows of ``windows``, each the characters of a window and then their labels.

    For each kind of span, the first ``SPAN_WINDOWS`` that hold one, by a hash of the row, and the
    first ``PLAIN_WINDOWS`` without any. Drawing from parts and then from what was drawn gives the
    same windows as drawing from all.
    """
    numbers = np.ascontiguousarray(windows).view(np.uint64)
    salts = np.arange(1, numbers.shape[1] + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    _, first = np.unique(mix(numbers ^ salts).sum(axis=1), return_index=True)
    kinds = (windows[first, WINDOW:] + 1) // 2
    places = [np.flatnonzero((kinds == kind).any(axis=1))[:SPAN_WINDOWS] for kind in range(1, len(KINDS) + 1)]
    places.append(np.flatnonzero(~kinds.any(axis=1))[:PLAIN_WINDOWS])
    return windows[first[np.unique(np.concatenate(places))]]


def window_rows(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, 2 * WINDOW)


def train_tagger(docs: DataFrame) -> Tagger | None:
    """A tagger from labelled windows of ``docs``; None if the texts hold no span.

    Labels come from ``pattern_spans`` on the texts as they are, with their spans loosened and with phone
    numbers run together with others. Texts in which the phone pattern ran on too far are left out, as
    their labels may be wrong.
    ``draw_windows`` chooses the windows, so neither copies nor numbers that are no personal data
    crowd out a kind of span.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drawn = np.empty((0, 2 * WINDOW), np.uint8)
        for batch in slices(batches):
            found = [drawn]
            for text in texts_with_signs(batch.column("text")).values():
                spans = pattern_spans(text)
                unclear = any(not fits(3, m.group()) for m in PHONE.finditer(text))
                variants = [loosened(text, spans), run_together(text, spans)] if spans else []
                for own, own_spans in [(text, spans), *variants] if not unclear else []:
                    starts, codes = window_codes(own)
                    labels = span_labels(len(own), own_spans)[starts[:, None] + np.arange(WINDOW)]
                    found.append(np.concatenate([codes, labels], axis=1).astype(np.uint8))
            drawn = draw_windows(np.concatenate(found))
        yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in drawn], pa.binary())], ["window"])

    def thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drawn = np.empty((0, 2 * WINDOW), np.uint8)
        for batch in batches:
            drawn = draw_windows(np.concatenate([drawn, window_rows(batch.column("window"))]))
        yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in drawn], pa.binary())], ["window"])

    labelled = docs.select("text").mapInArrow(label, "window binary").repartition(DRAWING_TASKS, "window")
    windows = draw_windows(window_rows(labelled.mapInArrow(thin, "window binary").toArrow().column("window"))).astype(np.int64)
    codes, labels = windows[:, :WINDOW], windows[:, WINDOW:]
    return Tagger(2 * len(KINDS) + 1).fit(codes, labels) if labels.any() else None


def texts_with_signs(texts: pa.Array) -> dict[int, str]:
    """The texts that can hold a span, by their place."""
    places = np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, SIGNS), False).to_numpy(zero_copy_only=False))
    return dict(zip(places.tolist(), texts.take(pa.array(places)).to_pylist(), strict=True))


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """The spans that the tagger sees in each text."""
    cut = [window_codes(text) for text in texts]
    codes = np.concatenate([c for _, c in cut]) if cut else np.empty((0, WINDOW), np.int64)
    labels = [tagger.decode(codes[i : i + 2048]) for i in range(0, len(codes), 2048)]
    labels, at, found = np.concatenate(labels) if labels else codes, 0, []
    margin = (WINDOW - STEP) // 2
    for text, (starts, _) in zip(texts, cut, strict=True):
        whole = np.zeros(len(text) + WINDOW + STEP, np.int8)
        for start, own in zip(starts, labels[at : at + len(starts)], strict=True):
            low = margin if start else 0
            high = WINDOW if start + WINDOW >= len(text) else WINDOW - margin
            whole[start + low : start + high] = own[low:high]
        at += len(starts)
        kinds = (whole[: len(text)].astype(int) + 1) // 2
        bounds = np.flatnonzero(np.diff(kinds, prepend=0, append=0) | np.append(whole[: len(text)] % 2, 0))
        spans = zip(bounds.tolist(), bounds[1:].tolist(), strict=False)
        found.append([(start, int(kinds[start]) - 1, end) for start, end in spans if kinds[start]])
    return found


def plausible(text: str, span: Span) -> bool:
    """Whether a tagged span is whole and holds what its kind needs."""
    start, kind, end = span
    found, around = text[start:end], text[max(0, start - 1) : start] + text[end : end + 1]
    if found != found.strip() or re.search(r"[0-9A-Za-z]", around) or "\n" in found:
        return False
    if kind == 0:
        return re.fullmatch(r"[\w.%+-]+ ?@ ?[\w-]+(\.[\w-]+)+", found) is not None
    if kind == 3:
        return local_phone(found) or PHONE.fullmatch(found) is not None and fits(kind, found)
    return re.fullmatch(r"[0-9][ .0-9-]+[0-9]", found) is not None and fits(kind, found) and (kind == 2 or found.count(".") == 3)


def find_private(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """``docs`` with ``private``, the spans of personal data in each whole text.

    A span has its kind, ``start`` and ``end`` in characters (end exclusive) and whether a pattern
    found it; spans are in order of start and kind. The tagger's spans are added where they touch
    no pattern's span. A null or empty text has none. Every row is kept, and a column already named
    ``private`` is replaced.
    """
    kept = docs.drop("private")
    kind_type = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            texts = texts_with_signs(batch.column("text"))
            tagged = tagged_spans(list(texts.values()), tagger) if tagger else [[]] * len(texts)
            for (row, text), more in zip(texts.items(), tagged, strict=True):
                spans = pattern_spans(text)
                new = [s for s in more if all(s[2] <= a or b <= s[0] for a, _, b in spans) and plausible(text, s)]
                found[row] = [
                    {"kind": KINDS[kind], "start": start, "end": end, "by_pattern": by_pattern}
                    for start, kind, end, by_pattern in sorted([(*s, True) for s in spans] + [(*s, False) for s in new])
                ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found, pa.list_(kind_type))], [*batch.schema.names, "private"]
            )

    return kept.mapInArrow(find, schema_text(kept, f"private {SPANS}"))


def mask_private(found: DataFrame) -> DataFrame:
    """What ``find_private`` returns with each span in the text replaced by its kind in brackets.

    Where spans overlap, the first one's kind stands for all of them. Drops ``private``.
    """
    masked = """
        aggregate(
            private,
            struct('' AS done, 0L AS at),
            (part, s) -> if(
                s.start < part.at,
                struct(part.done AS done, greatest(part.at, s.end) AS at),
                struct(
                    concat(part.done, substring(text, cast(part.at AS int) + 1, cast(s.start - part.at AS int)), '[', s.kind, ']') AS done,
                    s.end AS at
                )
            ),
            part -> concat(part.done, substring(text, cast(part.at AS int) + 1))
        )
    """
    columns = [c for c in found.columns if c != "private"]
    return found.selectExpr(*(f"if(size(private) > 0, {masked}, text) AS text" if c == "text" else f"`{c}`" for c in columns))
