"""Toxicity from document labels alone, by multiple-instance learning over sentences.

A document is a bag of sentences. Each sentence gets a probability of being toxic, and the
document's is their noisy-or: one minus the chance that no sentence is toxic. Only documents are
labelled, so the training pushes the blame to the sentences that toxic documents share and
harmless ones lack. The trained model therefore also says which sentences offend.

A word counts by itself and by its beginning, so that inflected forms of a word support each
other. The model holds one weight for each hashed feature; scoring needs only the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.llm.words import Words, hashes, schema_text, slices, split_words

FEATURE_BITS = 20
#: Lengths of the word beginnings that count as features.
BEGINNINGS = (3, 4, 5)
#: Labelled documents, at most, that one model is trained on.
TRAINING_DOCUMENTS = 6_000
EDGES = ".,;:!?\"'()[]{}*#$%&|<>«»¡¿-_"


class Model(NamedTuple):
    weights: np.ndarray  #: one for each hashed feature
    bias: float  #: of every sentence


def word_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of each distinct word, and of each number the word's place."""
    bare = pc.utf8_trim(pc.utf8_lower(words), characters=EDGES)
    lengths = pc.utf8_length(bare).to_numpy(zero_copy_only=False)
    kinds, owners = [hashes(bare)], [np.arange(len(bare))]
    for size in BEGINNINGS:
        longer = np.flatnonzero(lengths > size)
        starts = pc.utf8_slice_codeunits(bare.take(pa.array(longer)), 0, size).dictionary_encode()
        kinds.append((hashes(starts.dictionary) + np.uint64(size))[starts.indices.to_numpy()])
        owners.append(longer)
    features = np.concatenate(kinds) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - FEATURE_BITS)
    return features.astype(np.int64), np.concatenate(owners)


def sentence_starts(words: Words) -> np.ndarray:
    """Places in ``words.codes`` where a sentence starts; each text starts one."""
    stops = pc.match_substring_regex(words.distinct, r"[.!?…]\W*$").to_numpy(zero_copy_only=False)
    marks = np.zeros(len(words.codes) + 1, bool)
    if len(words.codes):
        marks[1:] = stops[words.codes]
    marks[words.starts[:-1]] = True
    return np.flatnonzero(marks[:-1])


def sentence_scores(texts: pa.Array, model: Model) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words, where each sentence starts, and each sentence's probability."""
    words = split_words(texts)
    starts = sentence_starts(words)
    if not len(starts):
        return words, starts, np.empty(0)
    features, owners = word_features(words.distinct)
    values = np.bincount(owners, model.weights[features], len(words.distinct))
    return words, starts, expit(np.add.reduceat(values[words.codes], starts) + model.bias)


def expit(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def train(texts: pa.Array, toxic: np.ndarray, rounds: int = 120, rate: float = 0.15, penalty: float = 2e-4) -> Model:
    """Fit sentence weights so that the noisy-or of each text's sentences matches its label.

    Full-batch gradient steps with per-weight step sizes, then shrinking towards zero, which
    leaves words that say nothing about toxicity without weight. Without a toxic or without a
    harmless text, every sentence gets the same small probability.
    """
    weights = np.zeros(1 << FEATURE_BITS)
    toxic = np.asarray(toxic, dtype=float)
    words = split_words(texts)
    starts = sentence_starts(words)
    if not len(starts) or len(set(toxic)) < 2:
        return Model(weights, -4.0)
    features, owners = word_features(words.distinct)
    known, features = np.unique(features, return_inverse=True)
    lengths = np.diff(starts, append=len(words.codes))
    text_of = np.searchsorted(words.starts, starts, side="right") - 1
    small, bias = np.zeros(len(known)), -6.0
    steps, bias_steps = np.full(len(known), 1e-8), 1e-8
    for _ in range(rounds):
        values = np.bincount(owners, small[features], len(words.distinct))
        sentence = expit(np.add.reduceat(values[words.codes], starts) + bias)
        harmless = np.exp(np.bincount(text_of, np.log1p(-sentence), len(texts)))
        blame = np.where(toxic == 1, -harmless / np.maximum(1 - harmless, 1e-6), 1.0)
        pull = blame[text_of] * sentence / len(texts)
        by_word = np.bincount(words.codes, np.repeat(pull, lengths), len(words.distinct))
        slope = np.bincount(features, by_word[owners], len(known))
        steps += slope**2
        step = rate / np.sqrt(steps)
        small -= step * slope
        small = np.sign(small) * np.maximum(np.abs(small) - step * penalty, 0)
        bias_steps += pull.sum() ** 2
        bias -= rate * pull.sum() / np.sqrt(bias_steps)
    weights[known] = small
    return Model(weights, bias)


def train_on(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS, seed: int = 11) -> Model:
    """A model from ``labels`` (``doc_id``, ``toxic`` 0 or 1) and the texts they belong to.

    ``most`` labels are drawn by a seeded hash, and only their texts are read out of ``docs``. Labels
    that are null or have no document are left out.
    """
    drawn = (
        labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL")
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"), F.xxhash64("doc_id", F.lit(seed)).alias("draw"))
        .orderBy("draw", "doc_id", "toxic")
        .limit(most)
    )
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").orderBy("draw", "toxic", "text")
    rows = sample.select("text", "toxic").toArrow()
    return train(rows.column("text").combine_chunks(), rows.column("toxic").to_numpy())


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``offending``, the sentences more likely toxic than not.

    An offending sentence is given by its first word's place in the text, its number of words
    and its own score. A text that is null or holds no word scores 0. Every row is kept, and
    columns of ``docs`` with the names of the two new ones are replaced.
    """
    kept = docs.drop("score", "offending")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, starts, scores = sentence_scores(batch.column("text"), shared.value)
            text_of = np.searchsorted(words.starts, starts, side="right") - 1
            safe = np.bincount(text_of, np.log1p(-scores), batch.num_rows)
            lengths = np.diff([*starts, len(words.codes)]).astype(np.int64)
            offending = [[] for _ in range(batch.num_rows)]
            for i in np.flatnonzero(scores > 0.5):
                first = int(starts[i] - words.starts[text_of[i]])
                offending[text_of[i]].append({"first_word": first, "n_words": int(lengths[i]), "score": float(scores[i])})
            kind = pa.list_(pa.struct([("first_word", pa.int64()), ("n_words", pa.int64()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(-np.expm1(safe)), pa.array(offending, kind)],
                [*batch.schema.names, "score", "offending"],
            )

    added = "score double, offending array<struct<first_word: long, n_words: long, score: double>>"
    return kept.mapInArrow(score, schema_text(kept, added))
