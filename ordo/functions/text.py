"""Column expressions for text values: presence tests and '+'-delimited model codes.

A product model is either one model code or a bundle written ``+A+B+C+``.
The helpers below clean such codes and split them the way the sales
roll-up and the bundle rules expect.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordo.functions.util import as_col


def is_present(value) -> Column:
    """True when ``value`` is not null and holds a character other than a space.

    Null, empty and all-space values are missing; a tab or a word padded with
    spaces is present. The result is never null.
    """
    c = as_col(value)
    return F.coalesce(c.rlike("[^ ]"), F.lit(False))


def strip_delimiters(value) -> Column:
    """Remove at most one leading and at most one trailing ``+``: ``+A+B+`` -> ``A+B``."""
    c = as_col(value)
    return F.regexp_replace(F.regexp_replace(c, r"^\+", ""), r"\+$", "")


def pair_prefix(value) -> Column:
    """The leading ``+X+Y+`` of a bundle code (no ``+`` inside X or Y), else ``''``.

    X and Y may be empty. Null stays null.
    """
    return F.regexp_extract(as_col(value), r"^\+[^+]*\+[^+]*\+", 0)


def components(value) -> Column:
    """Split a cleaned model code on ``+`` into its component codes.

    Trailing empty parts are dropped while leading and inner empty parts are
    kept, so ``'A+B'`` gives ``[A, B]``, ``'+A'`` gives ``['', A]`` and
    ``'A++'`` gives ``[A]``. The empty string gives ``['']`` and a code made of
    separators only gives an empty array. Null stays null.
    """
    c = as_col(value)
    without_trailing = F.regexp_replace(c, r"\++$", "")
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(without_trailing == "", F.array().cast("array<string>"))
        .otherwise(F.split(without_trailing, r"\+"))
    )


def first_pair(parts) -> Column:
    """Components 0 and 1 joined by ``+``; null when there are fewer than two."""
    p = as_col(parts)
    return F.when(F.size(p) >= 2, F.concat(F.get(p, 0), F.lit("+"), F.get(p, 1)))
