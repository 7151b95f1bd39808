"""Quality rules against brute-force counts and held-out ratings. All texts are made up for the tests."""

import random
import re
from collections import Counter

from ordo.llm import quality

SPACE = r"[\x20\x09-\x0D]"


def counted(text):
    """The statistics of a text, counted word by word and line by line."""
    text = text or ""
    words = [w for w in re.split(SPACE, text) if w]
    fives = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(fives)
    repeated = {i + k for i, five in enumerate(fives) if times[five] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.sub(SPACE, "", line)]
    chars = "".join(words)
    return (
        len(words), len(chars), sum(c.isalpha() for c in chars), sum(c.isupper() for c in chars),
        sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated),
    )


def test_statistics_equal_a_plain_count(spark):
    rng = random.Random(8)
    words = lambda n, kinds: " ".join(rng.choice(["la", "Être", "x#", "|", "ÖL", "b"][:kinds]) for _ in range(n))
    texts = ["\n".join(words(rng.randint(0, 12), rng.randint(1, 6)) for _ in range(rng.randint(1, 6))) for _ in range(200)]
    texts += [None, "", " \n\t\n ", "one", "\x0b\x0cа б\r\nа б\r\n", "a b c d e a b c d e", "a " * 5, "a " * 6, "   ", "é" * 5000, "w " * 30_000]
    df = spark.createDataFrame([(t, "clashes", i) for i, t in enumerate(texts)], "text string, n_words string, id int")
    got = {r.id: tuple(r)[1:] for r in quality.text_statistics(df).collect()}
    assert got == {i: counted(t) for i, t in enumerate(texts)}


def rated_texts(rng, n):
    """Plain sentences, of which some are full of symbols and others long-worded shouting; a few ratings are wrong."""
    rows = []
    for i in range(n):
        kind = rng.choice(["plain", "plain", "plain", "symbols", "shouting"])
        words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(rng.randint(12, 60))]
        if kind == "symbols":
            words = [w + "$$" if rng.random() < 0.6 else w for w in words]
        if kind == "shouting":
            words = [w.upper() for w in words]
        poor = (kind != "plain") != (rng.random() < 0.02)
        rows.append((i, " ".join(words), kind, None if i % 50 == 0 else int(not poor)))
    return rows


def test_rules_judge_held_out_texts(spark):
    rows = rated_texts(random.Random(9), 3000)
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind string, quality int")
    judged = quality.judge(docs, docs.where("doc_id % 4 != 0").select("doc_id", "quality"))
    kinds = {r[0]: r[2] for r in rows}
    right = [r.kept == (kinds[r.doc_id] == "plain") for r in judged.where("doc_id % 4 = 0 AND NOT base_failed").collect()]
    assert len(right) > 700 and sum(right) / len(right) > 0.97


def test_learned_rules_are_few_readable_and_centred(spark):
    columns = "n_words long, word_chars long, n_letters long, n_capitals long, n_symbols long, n_dup_lines long, n_repeat_words long, poor boolean"
    rows = [(100, 500, 400 + i % 7, i // 5 % 10, 20 * (i % 5), 0, 0, i % 5 >= 3 and i // 5 % 10 >= 5) for i in range(600)]
    rules = quality.learn_rules(spark.createDataFrame(rows, columns))
    judged = spark.createDataFrame(rows, columns).select("poor", quality.verdict(rules).alias("kept")).distinct().collect()
    assert {(r.poor, r.kept) for r in judged} == {(True, False), (False, True)}
    assert 1 <= len(rules) <= 4 and " > " in str(rules[0])
    assert all(c.threshold == 0.5 for rule in rules for c in rule.conditions if c.measure == "symbols")


def test_odd_rows_and_missing_ratings(spark):
    plain = "these are ten plain words that make up one text here"
    rows = [(1, plain), (1, plain), (None, plain), (2, None), (3, ""), (4, "too short"), (5, "again and again we go " * 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 0), (None, 0), (9, 0), (2, None)], "doc_id long, quality int")
    for ratings in (labels, labels.limit(0)):
        got = sorted(((r.doc_id, r.base_failed, r.kept) for r in quality.judge(docs, ratings).collect()), key=repr)
        want = [(1, False, True)] * 2 + [(2, True, False), (3, True, False), (4, True, False), (5, True, False), (None, False, True)]
        assert got == want
    assert quality.judge(docs.limit(0), labels).count() == 0
