"""Per-device site reports over a tables folder holding ``webrequest_raw``.

They read the raw text of every text-source record; nothing is decoded, so broken and repeated
records count like any other.
"""

from __future__ import annotations

from viewtally.operators import sites
from viewtally.plans.requests import text_rows


def observations(spark, tables_dir):
    return sites.site_observations(text_rows(spark, tables_dir))


def site_extract(spark, tables_dir):
    return observations(spark, tables_dir).select("key", "site")


def user_agent_extract(spark, tables_dir):
    return observations(spark, tables_dir).select("key", "ua")


def site_totals(spark, tables_dir):
    return sites.site_totals(observations(spark, tables_dir))


def site_total_join(spark, tables_dir):
    return sites.site_total_join(observations(spark, tables_dir))


def device_fanout(spark, tables_dir):
    return sites.device_fanout(site_total_join(spark, tables_dir))


def device_top_k(spark, tables_dir):
    return sites.top_sites(observations(spark, tables_dir))


def site_device_counts(spark, tables_dir):
    return sites.site_device_counts(observations(spark, tables_dir))


def top_sites(spark, tables_dir):
    return sites.top_sites(observations(spark, tables_dir))


def top_sites_leaderboard(spark, tables_dir):
    return sites.top_sites_leaderboard(observations(spark, tables_dir))


def top_sites_from_sequence_files(spark, folders, k=sites.TOP_K):
    """The per-device lists over raw SequenceFile folders of chosen hours, as the original job
    reads them: every record of the folders, undecoded."""
    from viewtally.sources.weblogs import read_sequence_files

    return sites.top_sites(sites.site_observations(read_sequence_files(spark, folders)), k)
