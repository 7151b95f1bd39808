"""Judge texts by an ordered list of threshold rules that is learned from rated examples.

A rule is a conjunction such as ``symbols > 0.2 and word_length <= 9``. Rules
are learned one after another (sequential covering): a rule grows by the
condition that best sets the poor texts apart from the good ones, is cut back
to the part that does best on other examples, and takes the texts it covers out
of the next rule's way. The list ends as one ``CASE`` expression over a few
statistics, so it can be read, and applied wherever Spark evaluates a column.

All work is done by DataFrame expressions. A step of learning is one count per
statistic and threshold over all rated texts, of which only the counts, whose
number is fixed, reach Spark's driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordo.llm.common import broadcast_if_small, settled

#: Words in a window that counts as repeated when the text holds it twice.
WINDOW = 5
SPACE = "\t\n\x0b\f\r "

#: What rules may look at, as expressions over the columns of :func:`text_statistics`.
MEASURES = {
    "words": "double(n_words)",
    "word_length": "word_chars / n_words",
    "letters": "n_letters / word_chars",
    "capitals": "n_capitals / word_chars",
    "symbols": "n_symbols / n_words",
    "repeated_lines": "n_dup_lines / n_words",
    "repeated_words": "n_repeat_words / n_words",
}


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def repeated_words(hashes: Column) -> Column:
    """Number of words that lie in a stretch of :data:`WINDOW` words found twice or more, by the words' hashes."""
    # Hashes of 2 and 4 words are hashed on, so that each step looks at two values only; what hangs over the end is cut off.
    joined = lambda left, right, words: F.zip_with(left, F.slice(right, words + 1, F.size(right)), lambda a, b: F.xxhash64(a, b))
    fives = lambda words, pairs: joined(joined(pairs, pairs, 2), words, 4)
    stretches = lambda words: F.slice(_bound(joined(words, words, 1), lambda pairs: fives(words, pairs)), F.lit(1), F.size(words) - (WINDOW - 1))
    is_twin = lambda rows: lambda row, i: (row["of"] == F.get(rows, i - 1)["of"]) | (row["of"] == F.get(rows, i + 1)["of"])
    placed = lambda found: F.sort_array(F.transform(found, lambda of, i: F.struct(of.alias("of"), i.alias("at"))))
    twins = lambda found: _bound(placed(found), lambda rows: F.filter(rows, lambda row, i: F.coalesce(is_twin(rows)(row, i), F.lit(False))))
    starts = lambda found: F.sort_array(F.transform(twins(found), lambda row: row["at"]))
    none = F.struct(F.lit(0).alias("covered"), F.lit(-WINDOW).alias("last"))
    cover = lambda sum_, at: F.struct((sum_["covered"] + F.least(F.lit(WINDOW), at - sum_["last"])).alias("covered"), at.alias("last"))
    counted = lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(
        F.aggregate(starts(found), none, cover, lambda sum_: sum_["covered"])
    )
    return _bound(hashes, lambda words: F.when(F.size(words) <= WINDOW, 0).otherwise(_bound(stretches(words), counted)))


def text_statistics(df: DataFrame, text: str = "text") -> DataFrame:
    """Replace ``text`` by counts over the whole of it, all of type long; a null text counts as empty.

    Words are what ASCII white space separates. ``n_words``; ``word_chars``,
    code points in words; ``n_letters``, ``n_capitals`` and ``n_symbols``
    (``#*$%&|<>``); ``n_dup_lines``, lines with a word that equal an earlier
    line; ``n_repeat_words``, words in stretches of five found twice or more.
    Columns with these names are replaced.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    only = lambda kept: F.length(F.regexp_replace(value, f"[^{kept}]++", ""))
    body = F.btrim(value, F.lit(SPACE))
    words = F.when(body != "", F.split(body, r"[\x20\x09-\x0D]++")).otherwise(F.array().cast("array<string>"))
    lines = F.filter(F.split(value, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    names = ["n_words", "word_chars", "n_letters", "n_capitals", "n_symbols", "n_dup_lines", "n_repeat_words"]
    split = df.withColumns({"_words": words, "_lines": lines})
    hashed = F.transform("_words", lambda word: F.xxhash64(word))
    counts = [
        F.size("_words"), F.length(F.array_join("_words", "")), only(r"\p{L}"), only(r"\p{Lu}"), only("#*$%&|<>"),
        F.size("_lines") - F.size(F.array_distinct("_lines")), repeated_words(hashed),
    ]
    others = [c for c in df.columns if c != text and c not in names]
    return split.select(*others, *[count.cast("long").alias(name) for name, count in zip(names, counts)])


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:g}"

    def column(self) -> Column:
        value = F.expr(MEASURES[self.measure])
        return value > self.threshold if self.above else value <= self.threshold


@dataclass(frozen=True)
class Rule:
    """Texts that meet all conditions are poor."""

    conditions: tuple[Condition, ...]

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))

    def column(self) -> Column:
        met = F.lit(True)
        for condition in self.conditions:
            met = met & condition.column()
        return met


def verdict(rules: list[Rule]) -> Column:
    """Whether a text is kept: the first rule that it meets turns it down."""
    decision = F.when(F.lit(False), False)
    for rule in rules:
        decision = decision.when(rule.column(), False)
    return decision.otherwise(True)


def _thresholds(rated: DataFrame, steps: int) -> dict[str, list[float]]:
    """Quantiles of every measure among the good and among the poor."""
    shares = F.array(*[F.lit(i / steps) for i in range(steps + 1)])
    cuts = lambda name, poor: F.percentile_approx(F.when(F.col("poor") == poor, F.expr(MEASURES[name])), shares, F.lit(1_000))
    found = rated.agg(*[cuts(name, poor).alias(f"{name}_{poor}") for name in MEASURES for poor in (True, False)]).first()
    return {name: sorted({v for poor in (True, False) for v in found[f"{name}_{poor}"] or []}) for name in MEASURES}


def _gain(before: tuple[int, int], after: tuple[int, int]) -> float:
    """Information gained per poor text that stays covered, times their number."""
    share = lambda counts: log2(counts[0] / sum(counts))
    return after[0] * (share(after) - share(before)) if after[0] else 0.0


def learn_rules(
    rated: DataFrame, most_rules: int = 12, most_conditions: int = 4, least_precision: float = 0.9, least_covered: int = 5, steps: int = 16
) -> list[Rule]:
    """Rules for poor texts, from the statistics of rated ones and their boolean column ``poor``.

    Two thirds of the rows, drawn by their content, grow rules, the others cut
    them back. A rule must cover at least ``least_covered`` rows of the latter
    and be right for ``least_precision`` of them; the first one that is not ends the list.
    Rows with a null ``poor`` or without words are left out. Without poor or
    without good rows there are no rules. ``steps`` sets how finely thresholds lie.
    """
    rated = rated.where("poor IS NOT NULL AND n_words > 0")
    cuts = _thresholds(rated, steps)
    if not all(cuts.values()):
        return []
    # A row's place among the thresholds of each measure is all that learning needs.
    place = lambda name: sum(((F.expr(MEASURES[name]) > cut).cast("int") for cut in cuts[name]), F.lit(0))
    drawn = F.pmod(F.xxhash64(*[c for c in rated.columns if c != "poor"]), F.lit(3))
    left = rated.select("poor", (drawn != 0).alias("grows"), *[place(name).alias(name) for name in MEASURES]).transform(settled)
    meets = lambda condition: (
        F.col(condition.measure) > cuts[condition.measure].index(condition.threshold)
        if condition.above
        else F.col(condition.measure) <= cuts[condition.measure].index(condition.threshold)
    )

    def grow() -> tuple[Condition, ...]:
        conditions, covered = (), left.where("grows")
        while len(conditions) < most_conditions:
            places = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("place")) for m in MEASURES]))
            counts = {m: [[0, 0] for _ in range(len(cuts[m]) + 1)] for m in MEASURES}
            for row in covered.select("poor", places.alias("at")).groupBy("at.measure", "at.place", "poor").count().collect():
                counts[row["measure"]][row["place"]][not row["poor"]] = row["count"]
            total = tuple(map(sum, zip(*counts["words"])))
            if not all(total):
                break
            options = []
            for measure, held in counts.items():
                below = [0, 0]
                for threshold, here in zip(cuts[measure], held):
                    below = [a + b for a, b in zip(below, here)]
                    above = [a - b for a, b in zip(total, below)]
                    options += [(_gain(total, tuple(above)), measure, True, threshold), (_gain(total, tuple(below)), measure, False, threshold)]
            gain, *best = max(options)
            if gain <= 0:
                break
            conditions += (Condition(*best),)
            covered = covered.where(meets(conditions[-1]))
        return conditions

    def cut_back(conditions: tuple[Condition, ...]) -> tuple[Condition, ...]:
        """The leading part of the rule that is right most often, net of its errors; none if it is not good enough."""
        met, counts = ~F.col("grows"), []
        for i, condition in enumerate(conditions):
            met = met & meets(condition)
            counts += [F.count_if(met & F.col("poor")).alias(f"right_{i}"), F.count_if(met & ~F.col("poor")).alias(f"wrong_{i}")]
        found = left.agg(*counts).first()
        scores = [(found[f"right_{i}"], found[f"wrong_{i}"]) for i in range(len(conditions))]
        worth = lambda score: (score[0] - score[1]) / max(1, sum(score))
        best = max(range(len(scores)), key=lambda i: (worth(scores[i]), scores[i][0]))
        right, wrong = scores[best]
        return conditions[: best + 1] if right + wrong >= least_covered and right >= least_precision * (right + wrong) else ()

    rules: list[Rule] = []
    while len(rules) < most_rules:
        grown = grow()
        kept = cut_back(grown) if grown else ()
        if not kept:
            break
        rules.append(Rule(kept))
        met = F.lit(True)
        for condition in kept:
            met = met & meets(condition)
        left = left.where(~met)
    return _between_examples(rules, rated)


def _between_examples(rules: list[Rule], rated: DataFrame) -> list[Rule]:
    """Move every threshold half way to the next value among the rated texts, which are judged as before."""
    conditions = sorted({c for rule in rules for c in rule.conditions}, key=str)
    if not conditions:
        return rules
    value = lambda c: F.expr(MEASURES[c.measure])
    lower = lambda c, i: F.max(F.when(value(c) <= c.threshold, value(c))).alias(f"lower_{i}")
    upper = lambda c, i: F.min(F.when(value(c) > c.threshold, value(c))).alias(f"upper_{i}")
    found = rated.agg(*[edge(c, i) for i, c in enumerate(conditions) for edge in (lower, upper)]).first()
    middle = {c: (found[f"lower_{i}"] + found[f"upper_{i}"]) / 2 for i, c in enumerate(conditions)}
    return [Rule(tuple(Condition(c.measure, c.above, middle[c]) for c in rule.conditions)) for rule in rules]


def judge(docs: DataFrame, labels: DataFrame, identity: str = "doc_id", text: str = "text", rating: str = "quality") -> DataFrame:
    """The statistics of every text with ``base_failed`` and ``kept``.

    A text fails at once (``base_failed``) with fewer than 10 words or more than
    a fifth of them in repeated stretches. For the others, rules are learned from
    those that ``labels`` rates (``rating`` 0 is poor, anything else good; of
    several ratings the lowest counts). Each text is read once. Null and
    repeated ids and repeated rows all stay; null ids have no rating.
    """
    counted = text_statistics(docs.select(identity, text), text)
    failed = F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    counted = counted.withColumn("base_failed", failed).transform(settled)
    ratings = labels.where(F.col(identity).isNotNull() & F.col(rating).isNotNull()).groupBy(identity).agg((F.min(rating) == 0).alias("poor"))
    rated = counted.where("NOT base_failed").join(broadcast_if_small(ratings.transform(settled)), identity)
    rules = learn_rules(rated.drop("base_failed"))
    return counted.withColumn("kept", ~F.col("base_failed") & verdict(rules))
