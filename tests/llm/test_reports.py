"""The reports' columns against plain Python, over a small table with odd rows.

All texts, addresses and numbers in it are made up for the test.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import pytest
from viewtally.llm import reports
from viewtally.llm.tokens import load_tokenizer

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def made_up_texts():
    draw = random.Random(31)
    vocabulary = ["apple", "stone", "Ünder", "日本", "river", "don't", "🙂", "quick,", "end.", "\n", "x1", "the"]
    texts = [" ".join(draw.choices(vocabulary, k=n)) for n in (1, 3, 40, 60, 90, 200, 700, 2500, 5000)]
    private = [
        "write to ann.b@mail.example.org, or bob@x.y.z. now", "from 10.0.0.1 and 999.1.1.1, then 1.2.3.4.5",
        "card 4111 1111 1111 1111 paid, 4111 1111 1111 1112 not", "call +1 (555) 123-4567 or +44 20 7946 0958 🙂 today",
    ]
    return [*texts, *private, " ".join(private), None, "", " \n\t", texts[3], texts[3], "<|endoftext|> a"]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(3 * i + 1, text, None, [None, "a", "b", "c"][i % 4]) for i, text in enumerate(made_up_texts())]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(doc_id, int(i % 3 == 0)) for i, (doc_id, *_) in enumerate(rows)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, {doc_id: text or "" for doc_id, text, *_ in rows}, {doc_id: source for doc_id, _, _, source in rows}


def by_document(report, texts):
    rows = {r.doc_id: r for r in report.collect()}
    assert report.count() == len(rows) and rows.keys() == texts.keys()
    return rows


def test_fingerprints(spark, corpus):
    folder, texts, _ = corpus
    found = by_document(reports.document_fingerprints(spark, folder), texts)
    ids = sorted(texts)
    for doc_id, after in zip(ids, ids[1:] + ids[:1], strict=True):
        text, row = texts[doc_id], found[doc_id]
        edit = len(text) // 4
        edited = text[: len(text) - edit] + texts[after][:edit]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
        assert (row.edited_fingerprint == row.fingerprint) == (edited == text)
        assert text != texts[after] or row.near_next == 1
    assert len({r.fingerprint for r in found.values()}) == len({*texts.values()})


def test_source_mix(spark, corpus):
    folder, texts, sources = corpus
    found = by_document(reports.source_mix(spark, folder), texts)
    sizes = {doc_id: len(WORD.findall(text)) for doc_id, text in texts.items()}
    of_source = defaultdict(int)
    for doc_id, size in sizes.items():
        of_source[sources[doc_id]] += size
    weights = dict(zip(sorted(filter(None, of_source)) + [None], (5, 2, 1, 5), strict=True))
    targets, open_sources, left = {}, dict(weights), sum(sizes.values())
    while open_sources:
        shares = {s: left * w / sum(open_sources.values()) for s, w in open_sources.items()}
        full = [s for s, share in shares.items() if share > 3 * of_source[s]]
        if not full:
            targets |= shares
            break
        for s in full:
            targets[s] = 3 * of_source[s]
            left -= targets[s]
            del open_sources[s]
    for doc_id, row in found.items():
        assert (row["size"], row.source_size) == (sizes[doc_id], of_source[sources[doc_id]])
        assert row.target == pytest.approx(targets[sources[doc_id]])
        assert 0 <= row.taken <= 3 * row["size"]


def test_token_counts(spark, corpus):
    folder, texts, _ = corpus
    tokenizer = load_tokenizer(reports.tokenizer_file("word_bpe_49k.json"))
    for doc_id, row in by_document(reports.document_tokens(spark, folder), texts).items():
        count = len(tokenizer.encode(texts[doc_id], add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(texts[doc_id].encode()), count, count > 2048)


def test_packed_sequences(spark, corpus):
    folder, texts, _ = corpus
    tokenizer = load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in reports.packed_sequences(spark, folder).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
    assert pieces.keys() == texts.keys()
    total = 0
    for doc_id, own in pieces.items():
        ids = [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 0]
        own.sort(key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own))) and len(own) == -(-len(ids) // 2048)
        for row, end in zip(own, [r.start for r in own[1:]] + [len(ids)], strict=True):
            data = b"".join(i.to_bytes(4, "little") for i in ids[row.start : end])
            assert (row.length, row.ids_crc32) == (end - row.start, zlib.crc32(data))
        assert own[0].start == 0 and all(r.length == 2048 for r in own[1:])
        total += len(ids)
    for places in sequences.values():
        places.sort()
        ends = [offset + length for offset, length in places]
        assert [offset for offset, _ in places] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert len(sequences) <= -(-total // 2048) + 1


def holds(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def test_private_data(spark, corpus):
    folder, texts, _ = corpus
    for doc_id, row in by_document(reports.private_data(spark, folder), texts).items():
        spans = [
            (m.start(), place, f"{kind}:{m.start()}:{m.end()}")
            for place, (kind, pattern) in enumerate(PATTERNS.items())
            for m in re.finditer(pattern, texts[doc_id])
            if holds(kind, m[0])
        ]
        base = [text for *_, text in sorted(spans)]
        assert row.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest(), texts[doc_id]
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [sum(b.startswith(kind) for b in base) for kind in PATTERNS]
        assert {*base} <= {*row.spans.split(",")}


def test_toxicity(spark, corpus):
    folder, texts, _ = corpus
    for doc_id, row in by_document(reports.document_toxicity(spark, folder), texts).items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == int(row.score >= 0.3)


def test_shards(spark, corpus):
    folder, texts, _ = corpus
    places = set()
    for doc_id, row in by_document(reports.document_shards(spark, folder), texts).items():
        data = texts[doc_id].encode()
        assert (row["size"], row.text_crc32, row.law, row.grown_shard) == (len(data) + 16, zlib.crc32(data), "rows", None)
        places.add((row.shard, row.slot))
    assert len(places) == len(texts) and all(0 <= shard < 40 and slot == 0 for shard, slot in places)
