"""Groups spelling variants: words one letter apart, the rare ones beside a much more frequent form.

Words a single insertion, deletion or replacement apart have nearly the same letters: seen as points of
letter counts, they lie at a squared distance of two at most. So the distinct words are dealt into cells
by how many letters they have of each of four groups of letters. An edit changes these numbers by one
at most, which leaves eleven cells to compare a cell with, in its own length and the next. The squared
distances between the words of two cells come from one matrix product, and only the pairs at most two
apart are compared letter by letter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.llm.storage import stored

#: Runs of letters of western European languages.
LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Letters that count towards the first three groups; the last has all others.
GROUPS = tuple("".join(c for c in LOWER + "".join(map(chr, range(0xC0, 0x100))) if ord(c) % 4 == g) for g in range(3))
#: From a cell to those of words with one more letter, or as many: changes in length and in three groups.
STEPS = (
    (0, 0, 0, 0),
    (1, 1, 0, 0), (1, 0, 1, 0), (1, 0, 0, 1), (1, 0, 0, 0),
    (0, 1, -1, 0), (0, 1, 0, -1), (0, 1, 0, 0), (0, 0, 1, -1), (0, 0, 1, 0), (0, 0, 0, 1),
)
#: Letters are counted in so many numbers; letters that share one can only bring words closer.
COUNTED = 32
#: Words of a cell compared in one task, about, and words multiplied at once.
CELL_WORDS, ROWS, COLUMNS = 20_000, 512, 4096
#: Words for each task of the comparison, about.
TASK_WORDS = 5_000


def word_counts(docs: DataFrame, shortest: int = 7, rarest: int = 2) -> DataFrame:
    """``word`` and ``n``, how often it occurs, of words with ``shortest`` letters and ``rarest`` occurrences.

    A word is a longest run of letters in a whole ``text``; A-Z count as a-z.
    """
    runs = F.filter(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0)), lambda run: F.length(run) >= shortest)
    counts = docs.select(F.explode(runs).alias("run")).groupBy("run").agg(F.count("*").alias("n"))
    words = counts.groupBy(F.translate("run", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n"))
    return words.where(F.col("n") >= rarest)


def letters(words: np.ndarray) -> np.ndarray:
    """The code points of each word in a row, zeros behind it."""
    return np.ascontiguousarray(words).view(np.uint32).reshape(len(words), -1)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    places = np.arange(len(codes))[:, None] * (COUNTED + 1) + np.where(codes, codes % COUNTED, COUNTED)
    counts = np.bincount(places.ravel(), minlength=len(codes) * (COUNTED + 1))
    exact = np.float32 if codes.shape[1] < 2000 else np.float64  # squares and products stay whole numbers
    return counts.reshape(len(codes), -1)[:, :COUNTED].astype(exact)


def one_edit(left: np.ndarray, right: np.ndarray, lengths: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Whether each word of ``right``, as long or one letter longer, is one edit away from that of ``left``."""
    places = np.arange(left.shape[1])
    unequal = left != right
    first = np.where(unequal.any(axis=1), unequal.argmax(axis=1), lengths)
    shifted = np.concatenate([right[:, 1:], np.zeros((len(right), 1), right.dtype)], axis=1)
    behind = ((left == shifted) | (places < first[:, None])).all(axis=1)
    return np.where(longer, behind, unequal.sum(axis=1) == 1)


def near_pairs(left: np.ndarray, right: np.ndarray, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Places of words one edit apart. Those of ``right`` are as long or one letter longer.

    ``same`` says that both are the same words, of which each pair is wanted once.
    """
    width = max(left.dtype.itemsize, right.dtype.itemsize) // 4
    left, right = letters(left.astype(f"U{width}")), letters(right.astype(f"U{width}"))
    counts, others = letter_counts(left), letter_counts(right)
    # With the squared lengths as two more numbers, a product is the squared distance, negated.
    squares, other_squares = (counts**2).sum(axis=1, keepdims=True), (others**2).sum(axis=1, keepdims=True)
    counts = np.concatenate([2 * counts, -squares, -np.ones_like(squares)], axis=1)
    others = np.concatenate([others, np.ones_like(other_squares), other_squares], axis=1)
    lengths, other_lengths = (left > 0).sum(axis=1), (right > 0).sum(axis=1)
    found = [np.empty((2, 0), np.int64)]
    for row in range(0, len(left), ROWS):
        for column in range(row // COLUMNS * COLUMNS if same else 0, len(right), COLUMNS):
            a, b = slice(row, row + ROWS), slice(column, column + COLUMNS)
            products = counts[a] @ others[b].T
            close = np.flatnonzero(products >= -2)
            i, j = close // products.shape[1] + row, close % products.shape[1] + column
            if same:
                i, j = i[i < j], j[i < j]
            near = one_edit(left[i], right[j], lengths[i], other_lengths[j] > lengths[i])
            found.append(np.stack([i[near], j[near]]))
    return tuple(np.concatenate(found, axis=1))


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n``, ``other`` and ``other_n`` for every two words one edit apart, both ways round.

    ``words`` has each ``word`` once, with its ``n``. Cells with many words are cut into blocks, and
    each block of a cell meets each block of the other.
    """
    names = ["length", *(f"group_{i}" for i in range(len(GROUPS)))]
    counts = [F.length("word"), *(F.length("word") - F.length(F.translate("word", group, "")) for group in GROUPS)]
    placed = stored(words.select("word", "n", *[c.alias(name) for c, name in zip(counts, names, strict=True)]), "words")
    cells = stored(
        placed.groupBy(*names).agg(F.ceil(F.count("*") / CELL_WORDS).cast("int").alias("blocks")), "cells"
    )
    steps = F.array(*[
        F.struct(F.lit(i).alias("step"), *[F.lit(change).alias(f"d_{n}") for n, change in zip(names, step, strict=True)])
        for i, step in enumerate(STEPS)
    ])
    reached = cells.select(*[F.col(n).alias(f"to_{n}") for n in names], F.col("blocks").alias("to_blocks"))
    links = (
        cells.select("*", F.explode(steps).alias("s"))
        .select(*names, "blocks", "s.step", *[(F.col(n) + F.col(f"s.d_{n}")).alias(f"to_{n}") for n in names])
        .join(reached, [f"to_{n}" for n in names])
    )
    links = stored(links.withColumn("cell", F.xxhash64(*names)), "cell-links")
    widest = links.groupBy("cell", *names).agg(F.first("blocks").alias("blocks"), F.max("to_blocks").alias("to_blocks"))
    own = placed.join(widest, names).select(
        "cell", F.pmod(F.xxhash64("word"), "blocks").cast("int").alias("i"),
        F.explode(F.expr("sequence(0, to_blocks - 1)")).alias("j"), F.lit(-1).alias("step"), "word", "n",
    )
    others = (
        placed.withColumnsRenamed({n: f"to_{n}" for n in names})
        .join(links, [f"to_{n}" for n in names])
        .select(
            "cell", F.explode(F.expr("sequence(0, blocks - 1)")).alias("i"),
            F.pmod(F.xxhash64("word"), "to_blocks").cast("int").alias("j"), "step", "word", "n",
        )
        .where("step > 0 OR i < j")
    )

    def compare(group: pa.Table) -> pa.Table:
        spelled, counts = group.column("word").combine_chunks(), group.column("n").to_numpy()
        texts, step = np.array(spelled.to_pylist(), str), group.column("step").to_numpy()
        left, right = np.flatnonzero(step < 0), np.flatnonzero(step >= 0)
        pairs = [np.empty((2, 0), np.int64)]
        if len(left) and len(right):
            a, b = near_pairs(texts[left], texts[right], False)
            pairs.append(np.stack([left[a], right[b]]))
        if len(left) and group.column("i")[0] == group.column("j")[0]:
            a, b = near_pairs(texts[left], texts[left], True)
            pairs.append(np.stack([left[a], left[b]]))
        a, b = np.concatenate(pairs, axis=1)
        one, two = np.concatenate([a, b]), np.concatenate([b, a])
        return pa.table({
            "word": spelled.take(pa.array(one)), "n": counts[one], "other": spelled.take(pa.array(two)), "other_n": counts[two]
        })

    keys = ("cell", "i", "j")
    tasks = max(1, round(placed.count() / TASK_WORDS))
    return own.unionByName(others).repartition(tasks, *keys).groupBy(*keys).applyInArrow(
        compare, "word string, n long, other string, other_n long"
    )


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word reached from it by following ``forms`` (``word``, ``form``).

    Forms never lead back. Each round doubles the steps taken, so there are few.
    """
    reached = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    while not reached.where("moved").isEmpty():
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = stored(
            reached.join(further, "root", "left").select(
                "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
            ),
            "roots",
        )
    return reached.select("word", "root")


def spelling_variants(docs: DataFrame, shortest: int = 7, rarest: int = 2, times: int = 10) -> DataFrame:
    """The words of ``docs`` with the more frequent form that each may be a variant of.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each word of ``shortest`` letters
    and ``rarest`` occurrences or more (see ``word_counts``). ``n_near`` counts the words one inserted, deleted or
    replaced letter away. The most frequent of them, or the first of equally frequent ones, is the word's
    ``form`` if it occurs at least ``times`` (2 or more) as often. ``root`` is what following the forms leads to, the
    word itself where there is none.

    Null and empty texts have no words; repeated rows count each time; columns but ``text`` are ignored.
    """
    words = stored(word_counts(docs, shortest, rarest), "word-counts")
    nearest = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best")
    )
    nearest = nearest.select("word", "n_near", F.col("best.other").alias("other"), (-F.col("best.less")).alias("other_n"))
    variant = F.col("other_n") >= times * F.col("n")
    found = stored(
        words.join(nearest, "word", "left").select(
            "word", F.when(variant, F.col("other")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(variant, F.col("other_n")).alias("form_n"),
        ),
        "variants",
    )
    roots = last_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
