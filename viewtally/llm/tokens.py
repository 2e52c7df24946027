"""Token counts and ids by a published tokenizer, worked out once per distinct piece of text.

Texts are first cut where white space follows other text. The tokenizers used here never join
what lies on both sides of such a cut, so each piece can be looked at alone, and a piece that
occurs a million times in a batch is tokenized once. A text's count is then the sum of its
pieces' counts, by how often each occurs.
"""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from viewtally.llm.words import schema_text, slices

#: The last two UTF-8 bytes of white-space characters outside ASCII; a cut after one would part
#: white space that belongs together. U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F, U+1680,
#: U+3000, U+0085 and U+00A0.
WIDE_SPACES = [
    *((0x80, last) for last in range(0x80, 0x8B)), (0x80, 0xA8), (0x80, 0xA9), (0x80, 0xAF),
    (0x81, 0x9F), (0x9A, 0x80), (0xC2, 0x85), (0xC2, 0xA0),
]


class Pieces(NamedTuple):
    starts: np.ndarray  #: the pieces of text i are codes[starts[i]:starts[i + 1]]
    codes: np.ndarray  #: for each piece, its place in distinct
    distinct: pa.Array


#: Splits a text into the stretches that byte-level BPE works on, one at a time.
BYTE_LEVEL = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: A piece of one word in Latin letters, with punctuation after it or none.
PLAIN_PIECE = r"^[\t-\r ]*(?P<word>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[!-/:-@\[-`{-~]*)$"

#: A piece that starts with white space and ends with a letter or sign.
APART = r"^[\t-\r ](?s:.*)[!-~À-ÖØ-öø-ɏ]$"


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    """The tokenizer in a ``tokenizers`` JSON file; read once per Python worker."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


@lru_cache(maxsize=4)
def load_ranks(path: str):
    """The byte-level BPE in a rank file, with the end-of-text string as the next free id."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        "ranks", pat_str=BYTE_LEVEL, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
    )


@lru_cache(maxsize=4)
def token_lengths(path: str) -> np.ndarray:
    """The number of bytes of each token in a rank file."""
    encoding = load_ranks(path)
    return np.array([len(encoding.decode_single_token_bytes(i)) for i in range(encoding.n_vocab)], np.int64)


@lru_cache(maxsize=1)
def byte_letters() -> dict[int, int]:
    """The printable character that byte-level BPE writes for each byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted({*range(0x100)} - {*printable})
    return {byte: 0x100 + place for place, byte in enumerate(hidden)}


def byte_level(pretoken: str) -> str:
    """A pre-token without white space as byte-level BPE writes it."""
    return pretoken if pretoken.isascii() else pretoken.encode().decode("latin-1").translate(byte_letters())


def split_pieces(texts: pa.Array) -> Pieces:
    """Cut each text before every run of ASCII white space that follows other text."""
    texts = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.large_string())])
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if ends[0] == ends[-1]:
        return Pieces(np.zeros(len(texts) + 1, np.int64), np.empty(0, np.int64), pa.array([], pa.string()))
    raw = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]]
    space = (raw == 0x20) | ((raw >= 0x09) & (raw <= 0x0D))
    cuts = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    wide = np.zeros(1 << 16, bool)
    wide[[first << 8 | last for first, last in WIDE_SPACES]] = True
    cuts = cuts[~wide[raw[np.maximum(cuts - 2, 0)].astype(np.int64) << 8 | raw[cuts - 1]]]
    marks = np.zeros(len(raw) + 1, bool)
    marks[cuts] = marks[ends - ends[0]] = True
    bounds = np.flatnonzero(marks)
    pieces = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(raw))
    ).dictionary_encode()
    return Pieces(np.searchsorted(bounds, ends - ends[0]), pieces.indices.to_numpy(), pieces.dictionary)


def count_tokens(texts: pa.Array, path: str) -> np.ndarray:
    """The number of tokens of each text by a lower-casing word tokenizer, without any text's ids.

    A piece that is a plain word, with or without punctuation after it, is two pre-tokens at
    most. Those are counted once per distinct pre-token by the bare BPE model. The tokenizer
    itself splits and counts every other piece.
    """
    pieces = split_pieces(texts)
    tokenizer = load_tokenizer(path)
    plain = pc.extract_regex(pieces.distinct, PLAIN_PIECE)
    counts = np.zeros(len(pieces.distinct), np.int64)
    is_plain = pc.is_valid(plain).to_numpy(zero_copy_only=False)
    for field in ("word", "marks"):
        parts = pc.utf8_lower(pc.struct_field(plain.filter(pa.array(is_plain)), field)).dictionary_encode()
        spelled = map(byte_level, parts.dictionary.to_numpy(zero_copy_only=False))
        each = np.array([len(tokenizer.model.tokenize(w)) if w else 0 for w in spelled], np.int64)
        counts[is_plain] += each[parts.indices.to_numpy()]
    others = pieces.distinct.filter(pa.array(~is_plain)).to_numpy(zero_copy_only=False).tolist()
    counts[~is_plain] = [len(e) for e in tokenizer.encode_batch_fast(others, add_special_tokens=False)]
    sums = np.concatenate([[0], np.cumsum(counts[pieces.codes])])
    return sums[pieces.starts[1:]] - sums[pieces.starts[:-1]]


def piece_ids(pieces: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all pieces, one piece after the other, and how many each piece has.

    Pieces that can stand behind each other without touching are encoded in one call and told
    apart by the byte lengths of their tokens.
    """
    encoding, token_bytes = load_ranks(path), token_lengths(path)
    apart = pc.match_substring_regex(pieces, APART).to_numpy(zero_copy_only=False)
    apart &= ~pc.match_substring(pieces, END_OF_TEXT).to_numpy(zero_copy_only=False)
    together = pieces.filter(pa.array(apart))
    joined = np.array(encoding.encode_ordinary("".join(together.to_numpy(zero_copy_only=False))), np.uint32)
    token_ends = np.cumsum(token_bytes[joined])
    piece_ends = np.cumsum(pc.binary_length(together).to_numpy(zero_copy_only=False), dtype=np.int64)
    lengths = np.zeros(len(pieces), np.int64)
    lengths[apart] = np.diff(np.searchsorted(token_ends, piece_ends, side="right"), prepend=0)
    alone = [
        encoding.encode(p, allowed_special="all") for p in pieces.filter(pa.array(~apart)).to_numpy(zero_copy_only=False)
    ]
    lengths[~apart] = [len(ids) for ids in alone]
    every = np.empty(int(lengths.sum()), np.uint32)
    of_joined = np.repeat(apart, lengths)
    every[of_joined] = joined
    every[~of_joined] = np.fromiter(chain.from_iterable(alone), np.uint32, len(every) - len(joined))
    return every, lengths


def token_ids(texts: pa.Array, path: str) -> Iterator[np.ndarray]:
    """The byte-level BPE ids of each text, by the rank file at ``path``."""
    pieces = split_pieces(texts)
    every, lengths = piece_ids(pieces.distinct, path)
    heads = np.cumsum(lengths) - lengths
    sizes = lengths[pieces.codes]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    places = np.repeat(heads[pieces.codes] - ends[:-1], sizes)
    places += np.arange(len(places))
    ids = every[places]
    for start, end in zip(ends[pieces.starts], ends[pieces.starts[1:]], strict=False):
        yield ids[start:end]


def with_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``docs`` with ``n_tokens``, the length of each whole text in tokens.

    No begin, end or other special token is added; special strings inside a text count as the
    tokenizer's file says. A null or empty text has 0 tokens. Every row is kept, and a column
    already named ``n_tokens`` is replaced. The file must be readable on every executor.
    """
    kept = docs.drop("n_tokens")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts = pa.array(count_tokens(batch.column("text"), tokenizer_path), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, counts], [*batch.schema.names, "n_tokens"])

    return kept.mapInArrow(count, schema_text(kept, "n_tokens long"))
