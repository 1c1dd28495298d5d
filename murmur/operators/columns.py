"""Column helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame, **columns) -> DataFrame:
    """Add ``columns``, each evaluated once per row, however it is filtered later.

    Catalyst pushes a filter through projections by substituting the projected
    expressions into it, so a filter on a parsed field would run the parse
    again inside the filter. Columns produced by a generator cannot be
    substituted: the filter stays above it and reads the computed values.
    """
    packed = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select("*", F.inline(F.array(packed)))
