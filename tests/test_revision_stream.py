"""The revision diff stream keeps every row and corrects a patch when an earlier revision comes late."""

from __future__ import annotations

import os

from viewtally.operators import revisions as rv
from viewtally.schemas import REVISION_SCHEMA
from viewtally.streaming import revisions as stream


def _revision(page, revision, day, text):
    # Made up for the test.
    return (page, revision, None, f"2026-05-{day:02}T00:00:00Z", f"Page {page}", 0, 1, "User", None, False, text)


def test_many_files_a_batch_and_a_late_revision(spark, scratch):
    source, out, checkpoint = f"{scratch}/in", f"{scratch}/diffs", f"{scratch}/checkpoint"
    first = [_revision(page, 10 * page + day, day, f"a\n{day}") for page in range(1, 7) for day in (1, 3, 5)]
    late = [_revision(page, 10 * page + 2, 2, "a\nlate") for page in range(1, 5)]
    late.append(late[0])  # delivered twice
    columns = [f.name for f in REVISION_SCHEMA.fields]
    for rows, files in ((first, 3), (late, 2)):
        spark.createDataFrame(rows, REVISION_SCHEMA).repartition(files).write.mode("append").parquet(source)
        arriving = spark.readStream.schema(REVISION_SCHEMA).parquet(source)
        stream.start_revision_diff_stream(arriving, out, checkpoint).awaitTermination()
    streamed = stream.current_diffs(spark, out, columns)
    whole = rv.revision_diffs(spark.createDataFrame(first + late, REVISION_SCHEMA))
    assert sorted(map(tuple, streamed.collect()), key=repr) == sorted(map(tuple, whole.select(*columns).collect()), key=repr)


def test_a_batch_reads_no_earlier_patches(spark, scratch):
    source, out, checkpoint = f"{scratch}/in", f"{scratch}/diffs", f"{scratch}/checkpoint"
    first = [_revision(1, day, day, f"a\n{day}") for day in (1, 3, 5, 7)]
    first += [_revision(2, 21, 1, None), _revision(2, 21, 1, None), _revision(None, 31, 1, "b")]
    # A late revision, a copy of one that has arrived, and pages without a number or a text.
    late = [_revision(1, 2, 2, "late"), first[3], _revision(2, 22, 2, ""), _revision(None, 32, 2, "c"), _revision(3, 41, 1, None)]
    columns = [f.name for f in REVISION_SCHEMA.fields]
    for batch, rows in enumerate((first, late)):
        spark.createDataFrame(rows, REVISION_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        arriving = spark.readStream.schema(REVISION_SCHEMA).parquet(source)
        stream.start_revision_diff_stream(arriving, out, checkpoint).awaitTermination()
        os.rename(f"{out}/patches/batch={batch}", f"{scratch}/batch={batch}")
    written = spark.read.parquet(f"{scratch}/batch=1")
    # The late revision changes the patch of the one after it; all other earlier patches stay.
    assert sorted(r.revision_id for r in written.collect()) == [2, 3, 7, 22, 32, 41]
    for batch in (0, 1):
        os.rename(f"{scratch}/batch={batch}", f"{out}/patches/batch={batch}")
    paged = [row for row in first + late if row[0] is not None]
    whole = rv.revision_diffs(spark.createDataFrame(paged, REVISION_SCHEMA)).select(*columns)
    streamed = stream.current_diffs(spark, out, columns)
    assert sorted(map(tuple, streamed.where("page_id IS NOT NULL").collect()), key=repr) == sorted(map(tuple, whole.collect()), key=repr)
    assert streamed.where("page_id IS NULL").count() == 2
