"""Column expressions for compact day keys and month labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordo.functions.util import as_col


def parse_day_key(value) -> Column:
    """Parse a compact ``yyyyMMdd`` day key (int or text) into a date.

    Only keys of exactly eight digits that form a real calendar date parse;
    anything else (seven digits, ``0``, 30 February, month 13, null) is null.
    """
    text = as_col(value).cast("string")
    return F.when(text.rlike("^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))


def month_label(day) -> Column:
    """The ``yyyy-MM`` label of a date, which sorts correctly as text."""
    return F.date_format(as_col(day), "yyyy-MM")
