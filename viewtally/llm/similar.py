"""Exact Jaccard join of documents on word n-grams, and the groups that the links form.

Documents meet in two steps:

1. *Pools.* Each document's shingle set gets min-hash keys, and documents that share a key are
   pooled. The number of keys follows from the threshold so that a pair at the threshold fails
   to meet less than once in 10**9 pairs, about as rarely as two shingles share a hash.
2. *Search.* Within a pool, every set is a query against an inverted index of the pool. The
   short inverted lists are merged and counted; the long ones are only probed, by binary search,
   for documents that the short ones left within reach of the overlap the threshold demands.
   The overlap found is exact, so a pool never makes a false link.

Equal sets are one node from the start, and a search passes over documents that it has already
connected, so thousands of copies give as many links as there are copies, not pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.llm.components import connected_components
from viewtally.llm.storage import stored
from viewtally.llm.words import hashes, mix, slices, split_words

#: Min-hash values that make up one key.
KEY_VALUES = 5
#: A pair at the threshold shares no key with at most this chance.
MISS_CHANCE = 1e-9
#: Documents searched in one task; larger pools are searched block against block.
POOL_DOCUMENTS = 4096
#: Weighs probing a long list against merging it, as in the published DivideSkip rule.
PROBE_WEIGHT = 0.0085


def key_count(percent: int) -> int:
    shared = (percent / 100) ** KEY_VALUES
    return max(1, math.ceil(math.log(MISS_CHANCE) / math.log1p(-shared))) if shared < 1 else 1


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A-Z count as a-z. A text of fewer than ``width`` words gives one shingle of all of them, a
    text without words or a null text none.
    """
    words = split_words(pc.ascii_lower(texts))
    word_hashes = hashes(words.distinct)[words.codes] if len(words.codes) else np.empty(0, np.uint64)
    odd = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    count = max(0, len(word_hashes) - width + 1)
    windows = np.zeros(count, np.uint64)
    for place in range(width):
        windows += word_hashes[place : place + count] * odd[place]
    windows = mix(windows)
    for start, end in zip(words.starts, words.starts[1:], strict=False):
        if end - start >= width:
            own = np.sort(windows[start : end - width + 1])
            yield own[np.concatenate([[True], own[1:] != own[:-1]])]
        elif end > start:
            few = word_hashes[start:end] * odd[: end - start]
            yield mix(few.sum(keepdims=True) + np.uint64(end - start))
        else:
            yield np.empty(0, np.uint64)


def set_id(shingles: np.ndarray) -> int:
    """One number for a whole set; equal sets have equal numbers."""
    return int(mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def set_keys(shingles: np.ndarray, keys: int) -> np.ndarray:
    """``keys`` min-hash keys of a set that is not empty."""
    odd = (mix(np.arange(1, keys * KEY_VALUES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(len(odd), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(values), 1024):
        np.minimum(lowest, (values[start : start + 1024, None] * odd).min(axis=0), out=lowest)
    weights = mix(np.arange(KEY_VALUES, dtype=np.uint64) + np.uint64(77)) | np.uint64(1)
    joined = (lowest.reshape(keys, KEY_VALUES).astype(np.uint64) * weights).sum(axis=1)
    return mix(joined + np.arange(keys, dtype=np.uint64)).view(np.int64)


def required(percent: int, left: int, right) -> np.ndarray:
    """The least overlap that links sets of these sizes: 100 * overlap >= percent * union."""
    return -(-percent * (left + right) // (100 + percent))


def linked_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links, as pairs of places in ``sets``, that connect just what all links together connect."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order], dtype=np.int64)
    count = len(sets)
    shingles, ranks = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    owners = np.repeat(np.arange(count), sizes)
    postings = np.sort(ranks.astype(np.int64) * count + owners)  # inverted lists, end to end
    heads = np.searchsorted(postings, np.arange(len(shingles) + 1) * count)
    lengths = np.diff(heads)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    group, links = np.arange(count), []
    for query in range(1, count):
        size = sizes[query]
        first = int(np.searchsorted(sizes[:query], -(-percent * size // 100)))
        if not size or first == query or (group[first:query] == group[query]).all():
            continue
        own = ranks[bounds[query] : bounds[query + 1]]
        own = own[np.argsort(lengths[own], kind="stable")]
        least = int(required(percent, size, sizes[first]))
        longest = int(lengths[own[-1]])
        probed = min(least - 1, int(least / (PROBE_WEIGHT * math.log2(longest + 1) + 1)))
        short, long = own[: size - probed], own[size - probed :]
        runs = lengths[short]
        places = np.arange(runs.sum()) + np.repeat(heads[short] - np.concatenate([[0], np.cumsum(runs)[:-1]]), runs)
        merged = postings[places] % count
        merged = merged[(merged >= first) & (merged < query)]
        found, overlap = np.unique(merged, return_counts=True)
        near = (overlap >= required(percent, size, sizes[found]) - probed) & (group[found] != group[query])
        for other, common in zip(found[near], overlap[near], strict=True):
            if group[other] == group[query]:
                continue
            wanted = long * count + other
            at = np.minimum(np.searchsorted(postings, wanted), len(postings) - 1)
            if common + (postings[at] == wanted).sum() >= required(percent, size, sizes[other]):
                links.append((int(order[query]), int(order[other])))
                group[group == group[other]] = group[query]
    return links


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The group of near copies that each document belongs to.

    Two documents link when ``100 * common shingles >= percent * shingles of either``, over
    distinct shingles of ``width`` words. Returns per row of ``docs`` its ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable by links.

    A null or blank text has no shingles and stays alone. Rows that repeat stay as they are, and
    link. Rows without a ``doc_id`` take part; a group of only such rows has no ``component_id``.
    Other columns are ignored.
    """
    keys = key_count(percent)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = list(shingle_sets(batch.column("text"), width))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_key"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
                    pa.array([set_keys(s, keys) if len(s) else None for s in sets], pa.list_(pa.int64())),
                ],
                ["doc_id", "text_key", "n_shingles", "set_id", "keys"],
            )

    # Finds a text again later. Where two texts share a key, both are looked at.
    text_key = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    texts = docs.select("doc_id", "text", text_key.alias("text_key"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sketches = stored(
        texts.mapInArrow(sketch, f"doc_id {id_type}, text_key long, n_shingles long, set_id long, keys array<long>"),
        "sketches",
    )
    links = _links(texts, sketches, width, percent)
    groups = connected_components(links)
    grouped = sketches.select("doc_id", "n_shingles", "set_id").join(
        groups.select(F.col("node").alias("set_id"), "component"), "set_id", "left"
    )
    grouped = stored(grouped.withColumn("component", F.coalesce("component", "set_id")), "groups")
    smallest = grouped.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return grouped.join(smallest, "component", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("smallest")).alias("component_id"),
    )


def _links(texts: DataFrame, sketches: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between the numbers of different shingle sets."""
    one_each = stored(
        sketches.where("set_id IS NOT NULL")
        .groupBy("set_id")
        .agg(F.min(F.struct("text_key", "keys")).alias("first"))
        .select("set_id", "first.text_key", "first.keys"),
        "sets",
    )
    keyed = one_each.select("set_id", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("set_id").alias("hub"), F.count("*").alias("sets")).where("sets > 1")
    pools = connected_components(keyed.join(shared, "key").select(F.col("set_id").alias("a"), F.col("hub").alias("b")))
    pools = stored(pools, "pools")
    blocks = pools.groupBy("component").agg(F.ceil(F.count("*") / POOL_DOCUMENTS).cast("int").alias("blocks"))
    placed = (
        pools.join(blocks, "component")
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .select(
            F.col("node").alias("set_id"),
            F.col("component").alias("pool"),
            F.least("block", "other").alias("left"),
            F.greatest("block", "other").alias("right"),
        )
        .join(one_each.select("set_id", "text_key"), "set_id")
    )

    def search(pool: pa.Table) -> pa.Table:
        sets = [s for chunk in pool.column("text").chunks for s in shingle_sets(chunk, width)]
        distinct = {set_id(s): s for s in sets if len(s)}
        ids = np.array(list(distinct), dtype=np.int64)
        pairs = np.array(linked_sets(list(distinct.values()), percent) if len(ids) > 1 else [], dtype=np.int64)
        pairs = pairs.reshape(-1, 2)
        return pa.table({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})

    # Any number of rows without an id may hold one text, and so share its key; one of them is enough.
    unnamed = texts.where("doc_id IS NULL").dropDuplicates(["text"])
    once = texts.where("doc_id IS NOT NULL").union(unnamed)
    pooled = once.join(placed, "text_key").select("pool", "left", "right", "text")
    return pooled.groupBy("pool", "left", "right").applyInArrow(search, "a long, b long")
