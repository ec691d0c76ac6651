"""General-purpose (non-text) column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def prevent_inlining(value: Column) -> Column:
    """Wrap an expression, preserving its value, so Spark cannot inline it into later filters or join conditions."""
    return explode(array(value))
