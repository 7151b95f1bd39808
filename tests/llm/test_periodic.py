"""Periodic runs against a search over every period and place. All texts are made up for the tests."""

import hashlib
import random
import time

from ordo.llm import periodic


def every_run(words):
    """Runs found by trying each period at each place."""
    found, n = [], len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period if end > start else 0
            if length >= max(6, 4 * period):
                run = words[start : start + length]
                if all(any(a != b for a, b in zip(run, run[shorter:])) for shorter in range(1, period)):
                    found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def without_repeats(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return [w for i, w in enumerate(words) if i not in dropped]


def looping_words(rng):
    words = []
    while len(words) < rng.randint(1, 70):
        unit = [rng.choice("abcde"[: rng.randint(1, 5)]) for _ in range(rng.randint(1, 13))]
        words += (unit * 6)[: rng.randint(1, 6 * len(unit))]
    return words


def test_runs_equal_a_search_over_all_periods():
    rng = random.Random(4)
    for _ in range(3000):
        words = looping_words(rng)
        runs = periodic.find_runs(words)
        assert runs == every_run(words)
        assert periodic.collapse(words, runs) == without_repeats(words, runs)


def test_long_repetitive_texts_take_near_linear_time():
    began = time.monotonic()
    assert periodic.find_runs(["a"] * 400_000) == [(0, 400_000, 1)]
    assert periodic.find_runs([*"abcdefghij"] * 40_000) == [(0, 400_000, 10)]
    assert time.monotonic() - began < 30


def test_summary_of_odd_rows(spark):
    rng = random.Random(5)
    texts = [" ".join(looping_words(rng)) for _ in range(40)]
    texts += [None, "", " \t\n", "a b " * 7, "é  é\té\né\ré é", "a b " * 3, "a b a b a b a b", texts[0]]
    rows = [(i if i % 9 else None, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    want = []
    for doc_id, text in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = every_run(words)
        best = min(runs, key=lambda run: (-run[1] / run[2], run[0], run[2])) if runs else None
        digest = lambda value: hashlib.sha256(value.encode()).hexdigest()
        want.append((
            doc_id, len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
            digest("".join(f"{s},{n},{p}\n" for s, n, p in runs)), digest(" ".join(without_repeats(words, runs))),
        ))
    got = [tuple(r) for r in periodic.summarise(df, "doc_id").collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    clashing = periodic.repeated_stretches(df.withColumnRenamed("doc_id", "runs"))
    assert clashing.columns == ["text", "runs", "collapsed"] and clashing.count() == len(rows)
    assert periodic.summarise(df.limit(0), "doc_id").count() == 0
