"""Removes passages that were seen before, sentence by sentence.

Every run of consecutive sentences that is long enough gets a hash, and runs with one hash are
repeats of each other, wherever in the corpus they stand. The first one, by ``doc_id`` and place,
stays; every sentence that another one covers goes. Runs slide by one sentence and overlap, so a
long repeated passage is covered whole although only short runs are compared.

A long sentence counts as several: it is cut before the word with the lowest checksum of every
``LONG_WORDS`` words in a row. Equal passages are thus cut at the same places, whatever stands around
them, but for ``LONG_WORDS`` words at either end, and any of over 50 words holds a run.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate, pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.llm.storage import stored
from viewtally.llm.words import hashes, mix, schema_text, slices

#: The shortest run that counts: enough sentences and enough words.
RUN_SENTENCES = 2
RUN_WORDS = 20
#: A sentence of more words is cut.
LONG_WORDS = 15
#: A text is cut behind each group of these; the sentences together are the whole text.
STOPS = ".!?\n\u3002\uff01\uff1f\uff0e\uff61\u0964\u0965\u061f\u06d4\u0589\u1362\u1367\u104b\u17d4"
SENTENCE = re.compile(f"[^{STOPS}]+[{STOPS}]*|[{STOPS}]+")
#: Chinese characters and Japanese kana, written without spaces: each counts as a word.
UNSPACED = "\u3041-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
WORD = f"[{UNSPACED}]|[^\t-\r {UNSPACED}]+"
SPACED_WORD = re.compile(f"[\t-\r ]*(?:{WORD})")
BASE = 0x9E3779B97F4A7C15
SIZE_BITS = 24


def cut_text(text: str | None) -> list[str]:
    """The sentences of a text, long ones in stretches; together they are the whole text."""
    parts = []
    for sentence in SENTENCE.findall(text or ""):
        words = SPACED_WORD.findall(sentence) if len(sentence) > LONG_WORDS else ()
        if len(words) <= LONG_WORDS:
            parts.append(sentence)
            continue
        sums = [crc32(word.strip().lower().encode()) for word in words]
        lowest, places = -1, [0]
        for end in range(LONG_WORDS, len(sums) + 1):
            if lowest < end - LONG_WORDS:  # of equal ones, the last
                lowest = min(range(end - 1, end - LONG_WORDS - 1, -1), key=sums.__getitem__)
            elif sums[end - 1] <= sums[lowest]:
                lowest = end - 1
            if lowest > places[-1]:
                places.append(lowest)
        starts = list(accumulate(map(len, words), initial=0))
        parts += [sentence[a:b] for a, b in pairwise([*(starts[place] for place in places), len(sentence)])]
    return parts


def sentence_runs(texts: pa.Array, sentences: int, words: int) -> tuple[np.ndarray, ...]:
    """Text, first sentence, number of sentences and hash of each run.

    From each sentence on, and up to each sentence, there is one run: the shortest of at least
    ``sentences`` sentences and ``words`` words. Runs compare by their words' letters, whatever
    the case and the white space around sentences.
    """
    cut = [cut_text(text) for text in texts.to_pylist()]
    ends = np.cumsum([0, *map(len, cut)])
    flat = pc.utf8_lower(pc.ascii_trim_whitespace(pa.array([s for own in cut for s in own], pa.string())))
    total = len(flat)
    if not total:
        return (np.empty(0, np.int64),) * 4
    sizes = pc.count_substring_regex(flat, WORD).to_numpy()
    before = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    text_of = np.repeat(np.arange(len(cut)), np.diff(ends))
    places = np.arange(total)
    ahead = np.maximum(np.searchsorted(before, before[:-1] + words), places + sentences)
    fits = ahead <= ends[text_of + 1]
    behind = np.minimum(np.searchsorted(before, before[1:] - words, side="right") - 1, places + 1 - sentences)
    fits_behind = behind >= ends[text_of]
    starts = np.concatenate([places[fits], behind[fits_behind]])
    stops = np.concatenate([ahead[fits], places[fits_behind] + 1])
    order = np.lexsort((stops, starts))
    starts, stops = starts[order], stops[order]
    new = np.concatenate([[True], (np.diff(starts) != 0) | (np.diff(stops) != 0)])[: len(starts)]
    starts, stops = starts[new], stops[new]
    # The hash of a run is a polynomial in its sentences' hashes, from sums up to each sentence.
    powers, inverse = np.ones((2, total + 1), np.uint64)
    powers[1:] = np.cumprod(np.full(total, BASE, np.uint64))
    inverse[1:] = np.cumprod(np.full(total, pow(BASE, -1, 1 << 64), np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes(flat) * powers[:-1])])
    found = mix((sums[stops] - sums[starts]) * inverse[starts] + (stops - starts).astype(np.uint64)).view(np.int64)
    return text_of[starts], starts - ends[text_of[starts]], stops - starts, found


def remove_repeated_sentences(docs: DataFrame, sentences: int = RUN_SENTENCES, words: int = RUN_WORDS) -> DataFrame:
    """``docs`` without sentences that an earlier passage of the corpus has already said.

    ``text`` holds what is left, with ``n_sentences`` (of the whole text, each stretch of a long
    sentence counted) and ``n_removed``. A text
    that loses nothing stays as it is, character by character; a null text stays null. Every row is
    kept. Rows with one ``doc_id`` count as the same document: what one of them loses by place, all
    lose, and copies of a row do not repeat each other. Rows without a ``doc_id`` stay as they are
    and repeat nothing. Columns with the new names are replaced.
    """
    kept = docs.drop("n_sentences", "n_removed", "runs")
    id_type = kept.schema["doc_id"].dataType.simpleString()

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text_of, starts, sizes, found = sentence_runs(batch.column("text"), sentences, words)
            place = (starts.astype(np.int64) << SIZE_BITS) | sizes
            yield pa.RecordBatch.from_arrays(
                [pa.array(found), batch.column("doc_id").take(pa.array(text_of)), pa.array(place)], ["run", "doc_id", "place"]
            )

    every = kept.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(runs, f"run long, doc_id {id_type}, place long")
    # Stored, so that the join below shuffles both sides alone and a run that half the corpus
    # repeats can be split over many tasks.
    first = stored(
        every.groupBy("run")
        .agg(F.min(F.struct("doc_id", "place")).alias("first"), F.max(F.struct("doc_id", "place")).alias("last"))
        .where("first <> last")
        .select("run", "first"),
        "repeated-runs",
    )
    repeats = every.join(first, "run").where("struct(doc_id, place) <> first")
    by_document = repeats.groupBy("doc_id").agg(F.collect_set("place").alias("runs"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, counts, removed = [], [], []
            for text, own in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist(), strict=True):
                cut = cut_text(text)
                keep = np.ones(len(cut), bool)
                for place in own or []:
                    start = place >> SIZE_BITS
                    keep[start : start + (place & ((1 << SIZE_BITS) - 1))] = False
                texts.append(text if keep.all() else "".join(s for s, stays in zip(cut, keep, strict=True) if stays).strip())
                counts.append(len(cut))
                removed.append(int((~keep).sum()))
            own = [pa.array(texts, pa.string()) if n == "text" else batch.column(n) for n in names]
            yield pa.RecordBatch.from_arrays(
                [*own, pa.array(counts, pa.int64()), pa.array(removed, pa.int64())], [*names, "n_sentences", "n_removed"]
            )

    names = kept.columns
    return kept.join(by_document, "doc_id", "left").mapInArrow(remove, schema_text(kept, "n_sentences long, n_removed long"))
