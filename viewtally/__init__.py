"""viewtally: hourly page-view counting, per-device site lists and revision diffs on Spark.

Every operator is a plain function from ``Column`` to ``Column`` or from ``DataFrame`` to
``DataFrame``. The ``plans`` package wires them into whole jobs over table folders, the
``sources`` package reads and writes the file formats, and ``streaming`` runs the counting jobs
incrementally with Structured Streaming.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
