"""Mixes sources of text to target weights by allocating equal blocks of words.

Each source gets a target number of words. The blocks of the whole mix go to sources by the
highest quotients of the Sainte-Laguë method: a source with quota q so far bids its share divided
by 2q + 1. Documents are dealt into shards by a seeded hash, and a source's quota is dealt out to
the shards by the blocks that it has there, so that it adds up however many shards there are. The
blocks in a shard are then chosen from a seeded start on, whole passes first.

A shard holds a bounded number of documents, so a source with most of the corpus is spread over
all shards, and only sums per source and shard are ever gathered.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtally.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: No source and no document gives more than so many times its own words.
MOST_PASSES = 3
BLOCK_WORDS = 64
SHARD_DOCUMENTS = 5_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_passes: int = MOST_PASSES) -> DataFrame:
    """``sizes`` (columns ``source``, ``source_size``; one row each) with the ``target`` of each source.

    All sizes together are shared out by weight. A source whose share is above ``most_passes``
    times its size gets just that, and the others share the rest by weight. The level at which
    sources are held back comes from running sums over the sources, in order of size per weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    up_to = Window.orderBy("ratio", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    every = Window.partitionBy(F.lit(1))
    total = F.sum("source_size").over(every)
    weighed = (
        sizes.withColumn("weight", weight.cast("double"))
        .withColumn("most", F.col("source_size").cast("double") * most_passes)
        .withColumn("ratio", F.col("most") / F.col("weight"))
        .withColumn("below", F.sum("most").over(up_to))
        .withColumn("above", F.sum("weight").over(every) - F.sum("weight").over(up_to))
        .withColumn("total", total.cast("double"))
        .withColumn("held", F.col("below") + F.col("ratio") * F.col("above") <= F.col("total"))
    )
    held = F.sum(F.when(F.col("held"), F.col("most")).otherwise(0.0)).over(every)
    free = F.sum(F.when(F.col("held"), 0.0).otherwise(F.col("weight"))).over(every)
    target = F.when(F.col("held"), F.col("most")).otherwise((F.col("total") - held) * F.col("weight") / free)
    return weighed.withColumn("target", target).select("source", "source_size", "target")


def apportion(shares: np.ndarray, limits: np.ndarray, seats: int) -> np.ndarray:
    """Seats by the highest quotients share / (2 * seats so far + 1), none above its limit.

    Ties go to the earlier share. Seats that the limits leave over are not given.
    """
    shares, limits = np.asarray(shares, float), np.asarray(limits, np.int64)
    seats = int(min(seats, limits[shares > 0].sum()))
    if seats <= 0:
        return np.zeros(len(shares), np.int64)

    def given(divisor: float) -> np.ndarray:
        return np.minimum(np.floor(np.minimum(shares / divisor + 0.5, 2.0**60)).astype(np.int64), limits)

    low, high = 0.0, 4 * shares.max()
    for _ in range(200):  # the largest number of seats that a common divisor gives without too many
        middle = (low + high) / 2
        if middle in (low, high):
            break
        low, high = (middle, high) if given(middle).sum() > seats else (low, middle)
    quota = given(high)
    for _ in range(seats - int(quota.sum())):  # what is left are ties at that divisor
        bids = np.where(quota < limits, shares / (2 * quota + 1), -1)
        quota[bids.argmax()] += 1
    return quota


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 17) -> DataFrame:
    """``docs`` with what the mix takes of each document.

    Adds ``size`` (words), ``source_size``, ``target`` (words of its source, there are and wanted),
    ``passes`` (how often the whole text is taken), ``parts`` (stretches taken once more, by first
    word and number of words) and ``taken`` (words taken, repeats counted).

    Every row is returned, taken or not. A null text has no words. A null source is a source of its
    own, after all others. Columns with the new names are replaced. The same rows give the same mix.
    """
    new = ("size", "source_size", "target", "passes", "parts", "taken")
    kept = docs.drop(*new)
    shards = max(1, round(kept.count() / SHARD_DOCUMENTS))
    sized = kept.select(
        F.struct(*kept.columns).alias("row"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.concat(F.when(F.col("source").isNull(), "-").otherwise("+"), F.coalesce("source", F.lit(""))).alias("name"),
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(shards)).alias("shard"),
    )
    cells = stored(sized.groupBy("name", "shard").agg(F.sum("size").alias("words")), "mix-cells")
    cells = cells.withColumn("blocks", F.expr(f"(words + {BLOCK_WORDS - 1}) div {BLOCK_WORDS}"))
    sources = cells.groupBy("name").agg(F.sum("words").alias("source_size"), F.sum("blocks").alias("source_blocks"))
    named = sources.select(F.expr("if(name = '-', null, substring(name, 2))").alias("source"), "source_size")
    targets = source_targets(named, weights).withColumn("name", F.expr("if(source is null, '-', concat('+', source))"))

    def quotas(every: pd.DataFrame) -> pd.DataFrame:
        every = every.sort_values("name")
        # The last block in a shard may be short, so a source's blocks count by their mean size.
        shares = every["target"] * every["source_blocks"] / every["source_size"].clip(lower=1)
        every["source_quota"] = apportion(shares, every["source_blocks"] * MOST_PASSES, round(shares.sum()))
        return every

    allotted = (
        sources.join(targets.select("name", "target"), "name")
        .groupBy()
        .applyInPandas(quotas, "name string, source_size long, source_blocks long, target double, source_quota long")
    )
    up_to = Window.partitionBy("name").orderBy("shard").rowsBetween(Window.unboundedPreceding, 0)
    due = "cast(source_quota AS decimal(19, 0)) * cast({} AS decimal(19, 0)) div greatest(source_blocks, 1)"
    dealt = (
        cells.join(allotted, "name")
        .withColumn("up_to", F.sum("blocks").over(up_to))
        .withColumn("quota", F.expr(f"{due.format('up_to')} - {due.format('(up_to - blocks)')}"))
        .select("name", "shard", "source_size", "target", "blocks", "quota")
    )
    running = Window.partitionBy("name", "shard").orderBy(F.xxhash64("row.doc_id", F.lit(seed + 1)), "row.doc_id", "size")
    placed = (
        sized.join(stored(dealt, "mix-quotas"), ["name", "shard"])
        .withColumn("end", F.sum("size").over(running.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("begin", F.col("end") - F.col("size"))
        .withColumn("passes", F.expr("if(blocks = 0, 0, quota div greatest(blocks, 1))"))
        .withColumn("more", F.expr("if(blocks = 0, 0, quota % greatest(blocks, 1))"))
        .withColumn("first", F.pmod(F.xxhash64("name", "shard", F.lit(seed)), F.greatest("blocks", F.lit(1))))
    )
    # The blocks taken once more run from the seeded one on, and around the end to the beginning.
    stretches = F.expr(f"""
        filter(
            transform(
                array(
                    struct(first * {BLOCK_WORDS} AS low, least(first + more, blocks) * {BLOCK_WORDS} AS high),
                    struct(0L AS low, greatest(first + more - blocks, 0L) * {BLOCK_WORDS} AS high)
                ),
                s -> struct(
                    greatest(s.low - begin, 0L) AS first_word,
                    least(s.high, end) - greatest(s.low, begin) AS n_words
                )
            ),
            p -> p.n_words > 0
        )
    """)
    taken = F.expr("passes * size + aggregate(parts, 0L, (sum, p) -> sum + p.n_words)")
    return placed.withColumn("parts", stretches).withColumn("taken", taken).select("row.*", *new)


def mixed_texts(mixed: DataFrame) -> DataFrame:
    """One row for each text that the mix takes: whole texts, as often as taken, and parts of texts.

    Takes what ``mix_sources`` returns. ``text`` holds the part; the columns it added are dropped.
    A text without words adds nothing to a mix and is left out.
    """
    whole = "transform(array_repeat(0, cast(passes AS int)), x -> struct(0L AS first_word, size AS n_words))"
    # Each word with the white space behind it; white space before the first word stands alone.
    pieces = r"split(text, '(?<=[\\x20\\x09-\\x0D])(?=[^\\x20\\x09-\\x0D])')"
    lead = r"if(text RLIKE '^[\\x20\\x09-\\x0D]', 1, 0)"
    part = f"array_join(slice({pieces}, cast(part.first_word AS int) + 1 + {lead}, cast(part.n_words AS int)), '')"
    others = [c for c in mixed.columns if c not in ("size", "source_size", "target", "passes", "parts", "taken")]
    return (
        mixed.withColumn("part", F.explode(F.expr(f"concat({whole}, parts)")))
        .where("part.n_words > 0")
        .withColumn("text", F.expr(f"if(part.n_words = size, text, {part})"))
        .select(*others)
    )
