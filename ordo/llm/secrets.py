"""Find secrets in texts: fixed key formats, and strings that look random.

Everything here is a column expression, so a scan runs inside the executors'
JVMs, needs no shuffle and keeps a row's text where it was read.

Two kinds of span are reported:

* *formats*: password-like assignments, cloud access keys and long hex strings;
* *entropy*: for each character class, whole strings drawn from that class whose
  Shannon entropy reaches a bound in at least one window of fixed width. The
  window slides one character at a time. Its entropy is not recomputed: one
  count goes up and one goes down, and the running sum of ``c * log2(c)``
  changes by those two terms. Strings on the allow-list are left out.

Offsets count code points from 0; the end is exclusive.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN_TYPE = "array<struct<start:int,rank:int,end:int,kind:string>>"


@dataclass(frozen=True)
class KeyFormat:
    """A fixed format. Matches whose last group is shorter than ``least`` are dropped."""

    kind: str
    pattern: str
    group: int
    least: int


@dataclass(frozen=True)
class RandomClass:
    """Strings over ``alphabet`` that may be random, and the entropy that makes them suspect.

    Strings that ``readable`` describes from end to end are no secrets, however many letters they use.
    """

    kind: str
    pattern: str
    alphabet: str
    window: int
    bits: float
    readable: str | None = None


KEY_FORMATS = (
    KeyFormat(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        1,
        6,
    ),
    KeyFormat("access", "AKIA[A-Z0-9]{16,}+", 0, 20),
    KeyFormat("hex", "[0-9a-f]{24,}+", 0, 24),
)

DIGITS = "0123456789"
LOWER = "abcdefghijklmnopqrstuvwxyz"

#: Paths, addresses and names: parts that are words or numbers, such as ``python3``, ``2nd`` or ``userGuide``, between separators.
WORDS = r"[0-9]{0,8}+(?:[A-Z]?[a-z]*+|[A-Z]++)[0-9]{0,8}+"
CAMEL_WORDS = r"(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+)++[0-9]{0,4}+"
READABLE = rf"^(?:[/_+-]*+(?:{WORDS}|{CAMEL_WORDS})(?=[/_+-]|$))++[/_+-]*+$"

#: The bound fits the alphabet: 20 random characters out of 36 have less than 3.3 bits in 3 of 1,000 cases, but less than 3.8 in 400.
RANDOM_CLASSES = (
    RandomClass("random_hex", r"\b(?=[a-fA-F]*+[0-9])(?=[0-9]*+[a-fA-F])[0-9a-fA-F]{20,}+\b", DIGITS + "abcdefABCDEF", 20, 3.0),
    RandomClass(
        "random_one_case",
        r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])(?:(?=[0-9a-f]*+[g-z])[a-z0-9]{20,}+|(?=[0-9A-F]*+[G-Z])[A-Z0-9]{20,}+)(?![A-Za-z0-9])",
        DIGITS + LOWER + LOWER.upper(),
        20,
        3.3,
    ),
    # Strings that the classes above cover from end to end are left to them.
    RandomClass(
        "random_base64",
        r"(?<![A-Za-z0-9+/_-])(?!(?:[a-z0-9]++|[A-Z0-9]++)(?![A-Za-z0-9+/_-]))(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{20,}+",
        DIGITS + LOWER + LOWER.upper() + "+/_-",
        20,
        3.8,
        READABLE,
    ),
)

#: Strings that look random but are public by nature: UUIDs, integrity hashes, placeholders.
ALLOWED = (
    r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$",
    r"^(?i:sha1|sha256|sha384|sha512|md5)-",
    r"(?i:example|placeholder|x{6,}|0123456789|abcdefghij)",
)


def _spans(text: Column, pattern: str, kind: str, rank: int, group: int = 0, least: int = 0) -> Column:
    """Leftmost non-overlapping matches, placed by adding up the texts between and in them."""
    found = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"),
    )

    def place(state: Column, item: Column) -> Column:
        start = state["at"] + F.length(item["gap"])
        end = start + F.length(item["match"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))
        # The text after the last match comes without a match and adds no span.
        kept = F.when(F.length(item["part"]) >= least, F.array(span).cast(SPAN_TYPE)).otherwise(_none())
        return F.struct(F.coalesce(end, start).alias("at"), F.concat(state["spans"], kept).alias("spans")).cast(
            f"struct<at:int,spans:{SPAN_TYPE}>"
        )

    start = F.struct(F.lit(0).alias("at"), _none().alias("spans")).cast(f"struct<at:int,spans:{SPAN_TYPE}>")
    placed = F.aggregate(found, start, place, lambda state: state["spans"])
    return F.when(text.rlike(pattern), placed).otherwise(_none())


def _none() -> Column:
    return F.array().cast(SPAN_TYPE)


def random_part(value: Column, kind: RandomClass) -> Column:
    """Where ``value`` has windows of at least ``kind.bits`` bits: struct ``(first, last)`` or null.

    ``first`` is the start of the first such window and ``last`` the end of
    the last one. A value shorter than the window has none.
    """
    width = kind.window
    weighted = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(width + 2)])
    enough = width * (math.log2(width) - kind.bits) + 1e-9
    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(kind.alphabet), c))
    state_type = "struct<counts:array<int>,sum:double,first:int,last:int>"

    def slide(state: Column, step: Column) -> Column:
        enter, leave = step["enter"], F.coalesce(step["leave"], F.lit(0))
        stays = enter == leave
        gone = F.when(leave > 0, F.get(state["counts"], leave - 1)).otherwise(0)
        come = F.get(state["counts"], enter - 1)
        change = F.when(stays, 0.0).otherwise(
            F.get(weighted, come + 1) - F.get(weighted, come) - F.get(weighted, gone) + F.get(weighted, F.greatest(gone - 1, F.lit(0)))
        )
        total = state["sum"] + change
        counts = F.when(stays, state["counts"]).otherwise(
            F.transform(state["counts"], lambda c, i: c + (i + 1 == enter).cast("int") - (i + 1 == leave).cast("int"))
        )
        high = (step["at"] >= width - 1) & (total <= enough)
        return F.struct(
            counts.alias("counts"),
            total.alias("sum"),
            F.coalesce(state["first"], F.when(high, step["at"] - width + 1)).alias("first"),
            F.when(high, step["at"] + 1).otherwise(state["last"]).alias("last"),
        ).cast(state_type)

    empty = F.struct(
        F.array_repeat(F.lit(0), len(kind.alphabet)).alias("counts"),
        F.lit(0.0).alias("sum"),
        F.lit(None).cast("int").alias("first"),
        F.lit(None).cast("int").alias("last"),
    ).cast(state_type)
    late = F.concat(F.array_repeat(F.lit(None).cast("int"), width), codes)
    steps = F.transform(
        F.arrays_zip(codes.alias("enter"), F.slice(late, F.lit(1), F.size(codes)).alias("leave")),
        lambda pair, at: F.struct(pair["enter"].alias("enter"), pair["leave"].alias("leave"), at.alias("at")),
    )
    return F.aggregate(steps, empty, slide, lambda s: F.when(s["first"].isNotNull(), F.struct(s["first"].alias("first"), s["last"].alias("last"))))


def _random_spans(text: Column, kind: RandomClass, rank: int, allowed: tuple[str, ...]) -> Column:
    candidates = _spans(text, kind.pattern, kind.kind, rank)
    value = lambda s: F.substring(text, s["start"] + 1, s["end"] - s["start"])
    allowed += (kind.readable,) if kind.readable else ()
    if allowed:
        listed = "|".join(f"(?:{p})" for p in allowed)
        candidates = F.filter(candidates, lambda s: ~value(s).rlike(listed))
    # The other windows of a random string belong to the same key.
    return F.filter(candidates, lambda s: random_part(value(s), kind).isNotNull())


def find_secrets(
    df: DataFrame,
    text: str = "text",
    output: str = "secrets",
    formats: tuple[KeyFormat, ...] = KEY_FORMATS,
    classes: tuple[RandomClass, ...] = RANDOM_CLASSES,
    allowed: tuple[str, ...] = ALLOWED,
) -> DataFrame:
    """Add ``output``: the spans of each text's secrets, ordered by start and then kind.

    Each element is a struct ``(start, rank, end, kind)``, where ``rank`` is the
    kind's place in the order of ``formats`` and then ``classes``. Spans of one
    format never overlap; spans of different formats may. A random-looking
    string is left out where it overlaps a format's span, which says more.
    A null or empty text has an empty array. Other columns, repeated rows and
    the number of rows stay as they are; an existing ``output`` is replaced.
    """
    value = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    by_format = F.concat(*[_spans(value, f.pattern, f.kind, i, f.group, f.least) for i, f in enumerate(formats)])
    by_class = F.concat(*[_random_spans(value, c, len(formats) + i, allowed) for i, c in enumerate(classes)])
    # Separate projections, so that each array is computed once and used by name.
    known, random = f"{output}__known", f"{output}__random"
    scanned = df.withColumns({known: by_format, random: by_class})
    apart = lambda s: ~F.exists(F.col(known), lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    return scanned.withColumn(output, F.array_sort(F.concat(F.col(known), F.filter(F.col(random), apart)))).drop(known, random)


def redact(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """``text`` with every span replaced by ``mark``; spans that overlap or touch share one mark."""
    state_type = "struct<at:int,parts:array<string>>"

    def cut(state: Column, span: Column) -> Column:
        apart = (span["start"] > state["at"]) | (F.size(state["parts"]) == 0)
        part = F.concat(F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit(mark))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.concat(state["parts"], F.when(apart, F.array(part)).otherwise(F.array().cast("array<string>"))).alias("parts"),
        ).cast(state_type)

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")).cast(state_type)
    rest = lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text)))
    return F.when(F.size(secrets) > 0, F.aggregate(secrets, start, cut, rest)).otherwise(text)
