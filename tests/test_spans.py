"""Overlapping spans resolved to one winner a day, against a day-by-day search."""

import datetime as dt
import heapq
import random
import time

from ordo.operators.spans import resolve_spans

DAY0 = dt.date(2020, 1, 1)
COLUMNS = "id int, start_time date, end_time date, model string, place int"


def day(n):
    return None if n is None else DAY0 + dt.timedelta(days=n)


def day_by_day(rows, first, last):
    """Runs of equal winners, found by looking at every row on every day."""
    out = []
    for key in {r[0] for r in rows if r[0] is not None}:
        held = [(s if s is not None else first, e if e is not None else last, m, p) for k, s, e, m, p in rows if k == key]
        run = None
        for today in range(first, last + 1):
            on = [(-s, e, m is not None, m or "", p is not None, p or 0, (m, p)) for s, e, m, p in held if s <= today < e]
            winner = min(on)[-1] if on else None
            if run and run[1] != winner:
                out.append((key, *run[1], day(run[0] if run[0] > first else None), day(today if today < last else None)))
                run = None
            if winner and not run:
                run = [today, winner]
    return sorted(out, key=repr)


def test_winners_equal_a_search_of_every_day(spark):
    rng = random.Random(10)
    rows = []
    for _ in range(900):
        start = rng.choice([None, *range(0, 60)])
        end = rng.choice([None, *range(0, 60)])
        rows.append((rng.choice([None, *range(12)]), start, end, rng.choice([None, "a", "b"]), rng.choice([None, 1, 2])))
    rows += rows[:50] + [(50, None, None, "x", 1), (51, 5, 5, "x", 1), (52, 9, 3, "x", 1)]
    df = spark.createDataFrame([(k, day(s), day(e), m, p) for k, s, e, m, p in rows], COLUMNS)
    got = resolve_spans(df, ["id"], "start_time", "end_time", ["model", "place"]).collect()
    want = day_by_day(rows, -5, 70)
    assert sorted(map(tuple, got), key=repr) == want
    assert resolve_spans(df.limit(0), ["id"], "start_time", "end_time", ["model"]).count() == 0


def test_a_key_with_very_many_overlapping_spans(spark):
    rng, n = random.Random(11), 100_000
    spans = {}
    for i in range(n):
        start = rng.randrange(6000)
        spans[start, start + rng.randrange(1, 3000)] = i
    df = spark.createDataFrame([(1, day(s), day(e), str(i), 0) for (s, e), i in spans.items()], COLUMNS)
    began = time.monotonic()
    got = {r.start_time: r.model for r in resolve_spans(df, ["id"], "start_time", "end_time", ["model"]).collect()}
    assert time.monotonic() - began < 60
    opens, heap, want, last = {}, [], {}, None
    for (s, e), i in spans.items():
        opens.setdefault(s, []).append((-s, e, str(i)))
    for today in range(9001):
        for span in opens.get(today, []):
            heapq.heappush(heap, span)
        while heap and heap[0][1] <= today:
            heapq.heappop(heap)
        winner = heap[0][2] if heap else None
        if winner != last and winner is not None:
            want[day(today)] = winner
        last = winner
    assert got == want
