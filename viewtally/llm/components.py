"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """For each linked node the smallest node it can reach: columns ``node``, ``component``.

    ``links`` has columns ``a`` and ``b`` of one orderable type; direction, repeats, self-links
    and links with a null end do not matter. Nodes without a link to another node are left out.

    Alternates two steps until every node points straight at the smallest of its component.
    First each node hands its larger neighbours to its smallest one, then each node hands its
    smaller neighbours to the smallest. A node with many neighbours is never gathered in one
    place: its smallest neighbour comes from a combined aggregate and is joined back.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    edges, seen = stored(edges.distinct(), "components"), None
    while True:
        ends = edges.selectExpr("high AS node", "low AS other").union(edges.selectExpr("low AS node", "high AS other"))
        hubs = ends.groupBy("node").agg(F.min("other").alias("hub"))
        large = (
            ends.where("other > node")
            .join(hubs, "node")
            .select(F.col("other").alias("high"), F.least("node", "hub").alias("low"))
            .distinct()
        )
        lowest = large.groupBy("high").agg(F.min("low").alias("hub"))
        small = (
            large.join(lowest, "high")
            .where("low <> hub")
            .selectExpr("low AS high", "hub AS low")
            .union(lowest.selectExpr("high", "hub AS low"))
        )
        edges = stored(small.distinct(), "components")
        state = edges.agg(
            F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))
        ).first()
        if state == seen:
            return edges.selectExpr("high AS node", "low AS component").union(
                edges.selectExpr("low AS node", "low AS component").distinct()
            )
        seen = state
