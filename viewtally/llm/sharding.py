"""Shuffles a corpus that does not fit into memory and deals it into shards of equal row counts.

Two passes. The first scatters whole rows by a seeded hash into buckets that fit into one task's
memory. The second puts each bucket into the order that a Fisher-Yates shuffle of its places gives
(Spark's ``shuffle``), one bucket behind the other. The shards are equal cuts of that order. All of
it is Spark's own functions. Rows move once, and the shuffles work on numbers alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bytes of text in one bucket, about.
BUCKET_BYTES = 16 << 20
#: Bytes that a row counts for beside its texts.
ROW_BYTES = 16


def bucket_count(rows: DataFrame, bucket_bytes: int) -> int:
    """The number of buckets of about ``bucket_bytes`` that hold all ``rows``, at least one."""
    texts = [f.name for f in rows.schema if isinstance(f.dataType, (T.StringType, T.BinaryType))]
    sizes = [F.coalesce(F.octet_length(name), F.lit(0)).cast("long") for name in texts]
    total = rows.agg(F.sum(sum(sizes, F.lit(ROW_BYTES).cast("long")))).first()[0]
    return max(1, -(-(total or 0) // bucket_bytes))


def shuffle_into_shards(
    rows: DataFrame, key: str, shards: int = 40, seed: int = 23, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """``rows`` in random order, dealt out: adds ``shard`` (from 0) and ``slot`` (its place there, from 0).

    Shards differ by one row at most, and slots have no gaps. ``key`` names a column that tells rows
    apart. Rows with a null or repeated key are dealt like any other, scattered by their other
    columns as well; only rows equal in every column share a bucket. A row larger than a bucket makes
    its bucket larger. Columns already named ``shard`` or ``slot`` are replaced. The same rows, seed
    and session settings give the same order.
    """
    own = rows.drop("shard", "slot")
    # Numbered names cannot clash with those that the steps below add.
    kept = own.toDF(*(f"column_{i}" for i in range(len(own.columns))))
    buckets = bucket_count(kept, bucket_bytes)
    main = kept.columns[own.columns.index(key)]
    # Spark does not hash maps.
    whole = F.xxhash64(F.lit(seed), *(f.name for f in kept.schema if "map<" not in f.dataType.simpleString()))
    scattered = kept.withColumn("row_hash", whole).withColumn("bucket", F.pmod("row_hash", F.lit(buckets)))

    in_order = Window.orderBy("bucket")
    everything = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    orders = (
        scattered.groupBy("bucket")
        .agg(F.count("*").alias("n"))
        .select(
            "bucket",
            (F.sum("n").over(in_order) - F.col("n")).alias("before"),
            F.sum("n").over(everything).alias("total"),
            "n",
        )
        # In a fixed order, so that a task that runs again shuffles alike.
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .withColumn("places", F.shuffle(F.expr("sequence(0L, n - 1)"), seed))
    )
    numbered = scattered.withColumn("number", F.row_number().over(Window.partitionBy("bucket").orderBy("row_hash", main)))
    placed = numbered.join(orders, "bucket").withColumn("place", F.expr("before + element_at(places, number)"))
    # Shard k holds the places from ceil(k * total / shards) on.
    dealt = placed.withColumn("shard", F.expr(f"cast(place * {shards} div total AS int)"))
    slot = F.expr(f"place - (cast(shard AS long) * total + {shards - 1}) div {shards}")
    return dealt.select(*kept.columns, "shard", slot.alias("slot")).toDF(*own.columns, "shard", "slot")


def write_shards(
    rows: DataFrame, folder: str, key: str, shards: int = 40, seed: int = 23, bucket_bytes: int = BUCKET_BYTES
) -> None:
    """Write the shuffled rows as Parquet, one folder per shard.

    Each task writes the buckets it holds, so a shard may be larger than any task's memory. It then
    has several files, each in slot order.
    """
    dealt = shuffle_into_shards(rows, key, shards, seed, bucket_bytes)
    dealt.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
