"""Revision-history reports over a tables folder holding ``revisions``."""

from __future__ import annotations

from viewtally.functions.revisions import revision_lines
from viewtally.operators import histories
from viewtally.operators import revisions as rv
from viewtally.sources.tables import read_table


def revisions_of(spark, tables_dir):
    return read_table(spark, tables_dir, "revisions")


def page_filter(spark, tables_dir, page_ids=rv.DEFAULT_PAGES):
    return rv.page_filter(revisions_of(spark, tables_dir), page_ids)


def revision_order(spark, tables_dir):
    return rv.revision_order(revisions_of(spark, tables_dir))


def previous_revision(spark, tables_dir):
    return rv.previous_revision(revisions_of(spark, tables_dir))


def revision_lines_report(spark, tables_dir):
    revisions = revisions_of(spark, tables_dir)
    return revisions.select("page_id", "revision_id", revision_lines("text").alias("lines"))


def revision_deltas(spark, tables_dir):
    return rv.revision_deltas(revisions_of(spark, tables_dir))


def patch_text(spark, tables_dir):
    return rv.patches(revisions_of(spark, tables_dir))


def revision_diffs(spark, tables_dir):
    return rv.revision_diffs(revisions_of(spark, tables_dir))


def revision_diffs_with_seed(spark, tables_dir):
    return rv.revision_diffs_with_seed(revisions_of(spark, tables_dir))


def revision_edit_sizes(spark, tables_dir):
    return rv.revision_edit_sizes(revisions_of(spark, tables_dir))


def page_edit_summary(spark, tables_dir):
    return rv.page_edit_summary(revisions_of(spark, tables_dir))


def latest_revisions(spark, tables_dir):
    return rv.latest_revisions(revisions_of(spark, tables_dir))


def revision_reconstruct(spark, tables_dir):
    return rv.revision_reconstruct(revisions_of(spark, tables_dir))


def current_text_authors(spark, tables_dir):
    return histories.current_text_authors(revisions_of(spark, tables_dir))


def identity_reverts(spark, tables_dir):
    """Reverts in the table of disputed pages."""
    return histories.identity_reverts(read_table(spark, tables_dir, "disputed_revisions"))


def page_growth(spark, tables_dir):
    return histories.page_growth(revisions_of(spark, tables_dir))


def article_views_and_edits(spark, tables_dir):
    """Readership from the request log beside the edit history of each article."""
    from viewtally.plans.requests import views_by_title

    return histories.article_views_and_edits(revisions_of(spark, tables_dir), views_by_title(spark, tables_dir))


def revision_diffs_from_avro(spark, in_path, out_path, page_ids=None):
    """Diff the revisions stored as Avro under ``in_path`` into Avro files at ``out_path``, with
    the input schema, and return what was written."""
    from viewtally.plans.jobs import revision_diffs_job
    from viewtally.sources.avro import read_avro

    revision_diffs_job(spark, in_path, out_path, page_ids)
    return read_avro(spark, out_path)
