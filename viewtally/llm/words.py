"""Words of Arrow text columns, as codes into a list of the distinct words.

A word is a run of characters other than the six ASCII white-space characters. Each distinct
word is looked at once per batch, however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Text bytes worked on at once; a longer text is worked on alone.
SLICE_BYTES = 2 << 20


class Words(NamedTuple):
    starts: np.ndarray  #: the words of text i are codes[starts[i]:starts[i + 1]]
    codes: np.ndarray  #: for each word, its place in distinct
    distinct: pa.Array


def split_words(texts: pa.Array) -> Words:
    """The words of each text; a null text has none."""
    pieces = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(pieces).to_numpy(zero_copy_only=False))])
    flat = pieces.flatten()
    filled = pc.greater(pc.binary_length(flat), 0)  # white space at either end leaves an empty piece
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    coded = flat.filter(filled).dictionary_encode()
    return Words(before[ends.astype(np.int64)], coded.indices.to_numpy(), coded.dictionary)


def hashes(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same on every machine."""
    return pd.util.hash_array(strings.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all of them."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds about ``SLICE_BYTES`` of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(lengths, dtype=np.int64) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:], strict=False):
            yield batch.slice(start, end - start)


def schema_text(docs: DataFrame, added: str) -> str:
    """The columns of ``docs`` and ``added`` ones as a schema in SQL."""
    own = [f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema]
    return ", ".join([*own, added])
