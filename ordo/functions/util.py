"""Small shared helpers for building expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(value) -> Column:
    """Accept a column name or a Column."""
    return F.col(value) if isinstance(value, str) else value
