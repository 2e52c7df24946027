"""Sites per device family, from raw log text.

A site is the whole first ``sitename=...&`` match in a raw record and a user agent the whole
first ``"user_agent":...",`` match, so no JSON is decoded and every record counts, broken ones
included. Every count below is an aggregate with a map-side partial step, so the one hot site
that most records share is combined inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtally.functions.requests import DEVICE_FAMILIES, site_extract, user_agent_extract

# List size of the per-device site lists.
TOP_K = 100
# Parts into which the records of one site are spread for a join.
SPREAD = 64


def site_observations(raw: DataFrame) -> DataFrame:
    """``key, site, ua`` for every raw record; the match texts are kept whole."""
    return raw.select(
        "key",
        site_extract("value").alias("site"),
        user_agent_extract("value").alias("ua"),
    )


def devices_of(ua) -> F.Column:
    """The device families whose name the agent text contains, case-sensitively, in list order.

    Built from plain ``contains`` tests, without a lambda, so it stays in generated code.
    """
    agent = F.col(ua) if isinstance(ua, str) else ua
    return F.array_compact(F.array(*[F.when(agent.contains(d), F.lit(d)) for d in DEVICE_FAMILIES]))


def site_totals(observations: DataFrame) -> DataFrame:
    """``site, total``: the number of records per site."""
    return observations.groupBy("site").agg(F.count(F.lit(1)).alias("total"))


def site_total_join(observations: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """``key, site, ua, total``: every record beside its site's total (inner, many to one).

    Each record finds its site because the totals come from the same records. Adaptive execution
    broadcasts the totals where it has measured them to be small. Where they are not, records meet
    them by site and a number drawn from the record, so a hot site is spread over ``SPREAD`` keys.
    """
    if totals is None:
        totals = site_totals(observations)
    numbered = observations.withColumn("_part", F.pmod(F.xxhash64("key", "ua"), F.lit(SPREAD)))
    repeated = totals.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))))
    return numbered.join(repeated, ["site", "_part"]).select("key", "site", "ua", "total")


def device_fanout(joined: DataFrame) -> DataFrame:
    """``key, device, site, total``: one row per device family the record's agent names."""
    return joined.select(
        "key", F.explode(devices_of("ua")).alias("device"), "site", "total"
    )


def site_device_counts(observations: DataFrame) -> DataFrame:
    """``device, site, requests, total``: requests per device and site, beside the site's total.

    Records are first counted per ``(site, device set)``: at most 32 device sets per site, so
    the shuffle moves pre-combined counts only, and a site shared by most records is still a
    handful of rows after it. The site total is a window over those few rows per site, so the
    records are read once and both outputs come from the same aggregate.
    """
    combos = (
        observations.withColumn("devices", devices_of("ua"))
        .groupBy("site", "devices")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    with_total = combos.withColumn("total", F.sum("requests").over(Window.partitionBy("site")))
    return (
        with_total.select("site", "total", F.explode("devices").alias("device"), "requests")
        .groupBy("device", "site", "total")
        .agg(F.sum("requests").alias("requests"))
        .select("device", "site", "requests", "total")
    )


def _expand_smallest(counts: DataFrame, k: int) -> DataFrame:
    """``device, position, site, total``: the k smallest entries per device, duplicates kept.

    Only the k best sites per device can contribute, each at most k times, so the list is rebuilt
    from at most k·k rows per device. Ties go by site.
    """
    order = Window.partitionBy("device").orderBy("total", "site")
    best = counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    repeated = best.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.least(F.col("entries"), F.lit(k)).cast("int")))
    )
    ranked = repeated.withColumn(
        "position", F.row_number().over(Window.partitionBy("device").orderBy("total", "site", "copy"))
    )
    return ranked.filter(F.col("position") <= k).select(
        "device", F.col("position").cast("int").alias("position"), "site", "total"
    )


def top_sites(observations: DataFrame, k: int = TOP_K) -> DataFrame:
    """The per-device lists as the original job builds them: smallest totals first, one entry
    per matching request, so one site may fill several places."""
    counts = site_device_counts(observations).withColumnRenamed("requests", "entries")
    return _expand_smallest(counts, k)


def top_sites_leaderboard(observations: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per device, the k sites with the largest totals, each once; ties go by site."""
    counts = site_device_counts(observations)
    order = Window.partitionBy("device").orderBy(F.col("total").desc(), F.col("site"))
    ranked = counts.withColumn("position", F.row_number().over(order))
    return ranked.filter(F.col("position") <= k).select(
        "device", F.col("position").cast("int").alias("position"), "site", "total"
    )
