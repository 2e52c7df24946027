"""Column functions over revision text and diff blocks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between two rendered change blocks of one patch.
DELTA_SEPARATOR = "\n\n\nDelta:\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def revision_lines(text: Column | str) -> Column:
    """Split text on ``\\n`` and drop the empty strings at the end.

    Null text and text made only of line breaks give ``[]``; the empty string gives ``[""]``;
    ``\\r`` is an ordinary character.
    """
    t = _col(text)
    trimmed = F.regexp_replace(t, r"\n+\z", "")
    return (
        F.when(t.isNull(), F.array().cast("array<string>"))
        .when((trimmed == "") & (t != ""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, "\n", -1))
    )


def _render_side(position: Column, lines: Column) -> Column:
    return F.format_string(
        "[position: %d, size: %d, lines: [%s]]",
        position,
        F.size(lines),
        F.array_join(lines, ", "),
    )


def patch_text(deltas: Column | str) -> Column:
    """Render a list of change blocks as patch text; no blocks give the empty string.

    A block reads ``Original:\\n<side>\\n\\nRevised:\\n<side>``, a side reads
    ``[position: P, size: N, lines: [a, b]]``, and blocks are joined by ``\\n\\n\\nDelta:\\n``.
    """
    blocks = F.transform(
        F.coalesce(_col(deltas), F.array()),
        lambda d: F.concat(
            F.lit("Original:\n"),
            _render_side(d["original_position"], d["original_lines"]),
            F.lit("\n\nRevised:\n"),
            _render_side(d["revised_position"], d["revised_lines"]),
        ),
    )
    return F.array_join(blocks, DELTA_SEPARATOR)
