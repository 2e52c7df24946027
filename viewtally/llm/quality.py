"""Cleans texts line by line and rejects documents that lose too much of themselves.

Each line is judged alone: it has to end like a sentence, must not be a menu or a table torn from
its page, must not be littered with signs and must not be boilerplate. Lines that fail go. A
document of which too little is left goes as a whole. All of it is Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
#: Phrases of lines that belong to a page, not to its text.
BOILERPLATE = (
    "all rights reserved", "licensed under", "released under", "cookie", "privacy policy", "terms of use",
    "terms of service", "enable javascript", "click here", "sign up for", "subscribe to", "share this", "lorem ipsum",
)
#: The share of its letters and signs that a document must keep.
LEAST_KEPT = 0.5
LEAST_WORDS = 50
#: Percent of the words that may stand in repeated three-word windows.
MOST_REPEATED = 50

#: What a line may end with, before white space.
LINE_ENDS = ".!?…。！？:;\"”»)]"
#: The rules that a line has to pass, given the line itself, its lower-case form and its number of words.
LINE_RULES = rf"""
    contains('{LINE_ENDS}', right(rtrim(' \t\r\u000B\u000C', l.line), 1))
    AND NOT ({" OR ".join(f"contains(l.low, '{phrase}')" for phrase in BOILERPLATE)})
    AND regexp_count(l.line, r'(^|\s)[|»›>•·]+(?=\s|$)') * 5 <= l.words
    AND length(l.line) - length(translate(l.line, '#*$%&|<>', '')) <= l.words div 5 + 1
    AND regexp_count(l.line, '!!') * 5 <= l.words
"""


def clean_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with counts, the cleaned text and the verdict on each document.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` describe the
    whole text. ``base_failed`` marks texts that are too short or repeat themselves. ``cleaned``
    holds the lines that passed, ``kept_chars`` their letters and signs, and ``kept`` is false where
    ``base_failed`` is true or less than half of the letters and signs passed.

    Every row is returned. A null text counts as empty and is not kept. Columns with the new names
    are replaced. The words of a text are sorted, not compared pair by pair, so a long text costs
    little more than its length.
    """
    new = (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "cleaned", "kept_chars", "kept",
    )
    body = "coalesce(text, '')"
    windows = r"""
        transform(
            if(size(words) < 3, array(), sequence(1, size(words) - 2)),
            i -> struct(xxhash64(element_at(words, i), element_at(words, i + 1), element_at(words, i + 2)) AS window, i AS at)
        )
    """
    # In order of window, a repeated one stands beside its equal; in order of place, each adds the
    # words that the one before it does not reach.
    repeated = """
        sort_array(transform(
            filter(
                windows,
                (w, i) -> coalesce(w.window = get(windows, i - 1).window, false) OR coalesce(w.window = get(windows, i + 1).window, false)
            ),
            w -> w.at
        ))
    """
    covered = "aggregate(repeated, struct(0L AS words, -2 AS last), (sum, at) -> struct(sum.words + least(3, at - sum.last) AS words, at AS last), sum -> sum.words)"
    read = r"transform(lines, line -> struct(line, lower(line) AS low, regexp_count(line, r'\S+') AS words))"
    counted = (
        docs.drop(*new)
        .withColumn("words", F.expr(f"filter(split({body}, r'{SPACES}'), w -> w <> '')"))
        .withColumn("lines", F.expr(rf"filter(split({body}, '\n'), line -> line RLIKE r'[^\x20\x09-\x0D]')"))
        .withColumn("windows", F.expr(f"sort_array({windows})"))
        .withColumn("repeated", F.expr(repeated))
        .withColumn("n_words", F.expr("cast(size(words) AS long)"))
        .withColumn("word_chars", F.expr("cast(length(array_join(words, '')) AS long)"))
        .withColumn("n_symbols", F.expr(f"cast(length({body}) - length(translate({body}, '#*$%&|<>', '')) AS long)"))
        .withColumn("n_dup_lines", F.expr("cast(size(lines) - size(array_distinct(lines)) AS long)"))
        .withColumn("n_repeat_words", F.expr(covered))
        .withColumn("base_failed", F.expr(f"n_words < {LEAST_WORDS} OR 100 * n_repeat_words > {MOST_REPEATED} * n_words"))
        .withColumn("cleaned", F.expr(f"array_join(transform(filter({read}, l -> {LINE_RULES}), l -> l.line), '\\n')"))
        .withColumn("kept_chars", F.expr(f"cast(length(regexp_replace(cleaned, r'{SPACES}', '')) AS long)"))
        .withColumn("kept", F.expr(f"NOT base_failed AND kept_chars >= {LEAST_KEPT} * word_chars"))
    )
    return counted.select(*docs.drop(*new).columns, *new)
