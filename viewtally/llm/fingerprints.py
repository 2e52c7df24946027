"""Fingerprints of texts that can be added and subtracted.

A text is a multiset of paragraphs. Each paragraph hashes to a vector of numbers, and the text's
fingerprint is the sum of the vectors, each lane modulo 2**32. The order of the paragraphs does
not matter, and a paragraph is inserted or deleted by adding or subtracting its own fingerprint.

The first lanes tell texts apart. The others count, for each bit of a hash, the sentences in which
it is set; how far two texts' counts lie apart estimates how many sentences they do not share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtally.llm.storage import stored

EXACT_LANES = 8
#: Bits of a sentence's hash, each counted in a lane of its own.
BIT_LANES = 64
#: A sentence ends with its line, or where white space follows these signs; longer ones count in
#: stretches of so many characters.
SENTENCES = r"(?<=[.!?]\s|\n)"
STRETCHES = r"(?<=\G(?s:.{200}))"


def fingerprint(text: str) -> Column:
    """The lanes of the text in column ``text``; a null text has those of an empty one."""
    whole = f"coalesce({text}, '')"
    paragraphs = f"filter(split({whole}, '\\n'), p -> p <> '')"
    # The lane comes first: it seeds the hash of the text, so texts that collide in one lane differ in others.
    # Each sum adds up numbers below 2**33, so it stays exact until it is reduced.
    exact = ", ".join(
        f"aggregate({paragraphs}, 0L, (sum, p) -> sum + (xxhash64({lane}, p) & 4294967295L), sum -> sum & 4294967295L)"
        for lane in range(EXACT_LANES)
    )
    sentences = f"filter(split({whole}, r'{SENTENCES}'), s -> length(s) > 1)"
    hashes = f"transform(flatten(transform({sentences}, s -> split(s, r'{STRETCHES}'))), s -> xxhash64(s))"
    return F.expr(f"struct(array({exact}) AS exact, {hashes} AS hashes)")


def lanes(parts: str) -> Column:
    """One array of all lanes from what ``fingerprint`` returns: exact lanes, sentences, bit counts."""
    half = BIT_LANES // 2
    # Two bits are counted at once, in the upper and the lower half of one sum.
    pairs = ", ".join(
        f"aggregate({parts}.hashes, 0L, (sum, h) -> sum + (shiftrightunsigned(h, {bit}) & 4294967297L))" for bit in range(half)
    )
    return F.expr(f"""
        concat(
            {parts}.exact,
            array(cast(size({parts}.hashes) AS long)),
            flatten(transform(array({pairs}), p -> array(p & 4294967295L, shiftrightunsigned(p, 32))))
        )
    """)


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "lanes") -> DataFrame:
    """``docs`` with the fingerprint of a text column as an array of longs from 0 to 2**32 - 1."""
    return docs.withColumn(name, fingerprint(text)).withColumn(name, lanes(name))


def combined(left: str, right: str, sign: str = "+") -> Column:
    """The fingerprint after inserting (``+``) or deleting (``-``) the paragraphs behind ``right``.

    A paragraph that is inserted or deleted must end with its line break, or be the text's last.
    """
    return F.expr(f"zip_with({left}, {right}, (a, b) -> (a {sign} b) & 4294967295L)")


def as_text(name: str) -> Column:
    return F.expr(f"array_join(transform({name}, lane -> lower(lpad(hex(lane), 8, '0'))), '')")


def likeness(left: str, right: str) -> Column:
    """About the share of sentences that two texts have in common, from 0 to 1.

    Centred at half the sentences, a text's bit counts are random projections of its multiset of
    sentences. Averaged over the bits, their squares estimate the squared length of each multiset
    and of the difference, of which the share is taken. Equal fingerprints give 1.
    """
    size = EXACT_LANES + 1

    def centred(lanes: str) -> str:
        return f"transform(slice({lanes}, {size + 1}, {BIT_LANES}), n -> 2D * n - element_at({lanes}, {size}))"

    def total(term: str) -> str:
        return f"aggregate(zip_with({centred(left)}, {centred(right)}, (a, b) -> {term}), 0D, (sum, x) -> sum + x)"

    apart, both = total("(a - b) * (a - b)"), total("a * a + b * b")
    return F.expr(f"if({left} = {right}, 1D, greatest(0D, 1 - {apart} / greatest({both}, 1D)))")


def following_documents(docs: DataFrame) -> DataFrame:
    """For each ``doc_id`` the one before it (``before``) and the length of that one's text.

    The first follows the last. The ids are sorted in ranges, and only one row per range is looked
    at across ranges.
    """
    lengths = docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max(F.length("text")).alias("n"))
    ranges = stored(
        lengths.repartitionByRange("doc_id").withColumn("range", F.spark_partition_id()), "document-order"
    )
    within = Window.partitionBy("range").orderBy("doc_id")
    last = ranges.groupBy("range").agg(F.max(F.struct("doc_id", "n")).alias("last"))
    by_range = Window.orderBy("range")
    final = F.last("last").over(by_range.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    previous = last.select("range", F.coalesce(F.lag("last").over(by_range), final).alias("last"))
    own = ranges.withColumn("previous", F.lag(F.struct("doc_id", "n")).over(within))
    before = F.coalesce("previous", "last")
    return own.join(previous, "range").select(
        "doc_id", before["doc_id"].alias("before"), before["n"].alias("before_n")
    )


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edited copy, with their likeness.

    The edited copy has the last quarter of the characters replaced by as many (or all) of the next
    document's first ones, by ascending ``doc_id``; the first document follows the last. Returns
    ``doc_id``, ``n_chars``, ``edited``, ``lanes``, ``edited_lanes`` and ``next_lanes``.

    A null text counts as empty. Rows that share a ``doc_id`` all have the same next document, the
    one with the next higher id. Rows without a ``doc_id`` have none: their copy only loses its end.
    Other columns are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # The id as text is never null, so both joins below read the same shuffled rows.
    keyed = with_fingerprint(texts.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), "text"))
    order = following_documents(texts).select(F.col("doc_id").cast("string").alias("id"), "before", "before_n")
    heads = (
        keyed.join(order.where("id IS NOT NULL"), "id")
        .select(
            F.col("before").cast("string").alias("id"),
            F.struct(F.expr("left(text, cast(before_n div 4 AS int))").alias("head"), F.col("lanes")).alias("next"),
        )
        .groupBy("id")
        .agg(F.min("next").alias("next"))
    )
    edited = F.expr("concat(left(text, cast(length(text) - length(text) div 4 AS int)), coalesce(next.head, ''))")
    joined = keyed.join(heads, "id", "left").select(
        F.expr(f"cast(nullif(id, '') AS {id_type})").alias("doc_id"),
        F.length("text").cast("long").alias("n_chars"),
        edited.alias("edited"),
        "lanes",
        F.col("next.lanes").alias("next_lanes"),
    )
    return with_fingerprint(joined, "edited", "edited_lanes")
