"""Find stretches of words that repeat with a fixed period, such as looping lines.

Words are read one after another. Each earlier occurrence of the current word
lies on a diagonal, named by its lag, and makes that diagonal's match one word
longer; a diagonal that is not continued has ended and gives its run at once.

Only the occurrences that can belong to a run are followed. A run holds at least
four periods, so it repeats some context, a stretch of words as long as its
period or longer. Where that context occurs nearest before is its smallest
period. Contexts of doubling length cover all periods, so at most a few
diagonals are open at any word, however repetitive the text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A run has at least this many words ...
LEAST_WORDS = 6
#: ... and at least this many periods.
LEAST_PERIODS = 4

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class Run(NamedTuple):
    start: int
    length: int
    period: int


def _nearest_before(names: np.ndarray) -> np.ndarray:
    """How far back each name occurred last; 0 where it is new."""
    order = np.argsort(names, kind="stable")
    same = names[order][1:] == names[order][:-1]
    back = np.zeros(len(names), dtype=np.int64)
    back[order[1:][same]] = np.diff(order)[same]
    return back


def _open_diagonals(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words that repeat a context, the lag of its last occurrence and its length, in text order."""
    found = []
    names, context = words, 1
    # A context of 4 words serves periods 1 to 3, one of 8 words periods 4 to 7, and so on.
    while context <= len(words) // 2:
        _, names = np.unique(names[:-context] * (len(words) + 1) + names[context:], return_inverse=True)
        context *= 2
        if context < 4:
            continue
        back = _nearest_before(names)
        if not back.any():
            break  # A longer context repeats only if this one does.
        at = np.flatnonzero((back >= (context // 2 if context > 4 else 1)) & (back < context))
        found.append((at + context - 1, back[at], np.full(len(at), context)))
    if not found:
        return (np.empty(0, dtype=np.int64),) * 3
    at, lag, context = map(np.concatenate, zip(*found))
    order = np.argsort(at, kind="stable")
    return at[order], lag[order], context[order]


def find_runs(words: list) -> list[Run]:
    """The runs of ``words``, by start, then period.

    A run is a stretch with smallest period ``period`` (words that far apart are
    equal) that no neighbouring word extends, of at least
    :data:`LEAST_PERIODS` periods and :data:`LEAST_WORDS` words.
    """
    if len(words) < LEAST_WORDS:
        return []
    numbers: dict = {}
    known = np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64)
    runs = []
    matches: dict[int, list[int]] = {}  # lag of an open diagonal: its first and its latest matching word

    def close(before: int) -> None:
        for lag in [lag for lag, (_, latest) in matches.items() if latest < before]:
            first, latest = matches.pop(lag)
            length = latest - first + 1 + lag
            if length >= max(LEAST_WORDS, LEAST_PERIODS * lag):
                runs.append(Run(first - lag, length, lag))

    now = -1
    for at, lag, context in zip(*(column.tolist() for column in _open_diagonals(known))):
        if at != now:
            close(at - 1)
            now = at
        if lag in matches:
            matches[lag][1] = at
        else:
            matches[lag] = [at - context + 1, at]
    close(len(words))
    return sorted(runs, key=lambda run: (run.start, run.period))


def collapse(words: list, runs: list[Run]) -> list:
    """``words`` with one period left of each run: a word goes if it lies in a run after that run's first period."""
    kept, done = [], 0
    for start, end in sorted((run.start + run.period, run.start + run.length) for run in runs):
        kept += words[done:start]
        done = max(done, end)
    return kept + words[done:]


def repeated_stretches(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``runs``, an array of ``start``, ``length`` and ``period`` in words, and ``collapsed``.

    Words are what ASCII white space separates, numbered from 0. ``collapsed``
    is the text with one period of each run, its words joined by single spaces.
    A null or blank text has no runs and an empty ``collapsed``. All rows stay,
    repeated ones too; columns named ``runs`` or ``collapsed`` are replaced. The
    time for a text grows nearly in proportion to its length, whatever it holds.
    """
    kept = df.drop("runs", "collapsed")
    added = T.StructType.fromDDL("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    schema = T.StructType([*kept.schema.fields, *added.fields])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, left = [], []
            for value in batch.column(text):
                words = (value.as_py() or "").encode().split()
                runs = find_runs(words)
                found.append([run._asdict() for run in runs])
                left.append(b" ".join(collapse(words, runs)).decode())
            columns = [pa.array(found, pa.list_(_RUN)), pa.array(left, pa.string())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, "runs", "collapsed"])

    return kept.mapInArrow(read, schema)


def most_repeated(runs: Column) -> Column:
    """The run with the most periods, compared exactly; the first one of equals, null without runs."""
    more = lambda run, best: run["length"] * best["period"] > best["length"] * run["period"]
    return F.aggregate(runs, F.get(runs, 0), lambda best, run: F.when(more(run, best), run).otherwise(best))


def summarise(df: DataFrame, identity: str, text: str = "text") -> DataFrame:
    """One row per row of ``df``: how many runs its text has, the most repeated one, and two digests.

    ``exponent_milli`` is a thousand times the run's length in periods, rounded
    down. ``runs_sha256`` covers a line ``start,length,period`` per run and
    ``collapsed_sha256`` the text with one period of each run.
    """
    found = repeated_stretches(df.select(identity, text), text).withColumn("best", most_repeated(F.col("runs")))
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    return found.select(
        identity,
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
