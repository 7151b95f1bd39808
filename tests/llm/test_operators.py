"""Corpus operators against brute force, exact round trips or held-out accuracy.

All texts, pages and secrets here are made up for the tests.
"""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordo.llm import digest, html_text, language, mixing, neighbours, packing, repeats, secrets, simhash, warc
from ordo.llm.common import ranged
from ordo.llm.graph import components

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
TEXTS = "doc_id long, text string"


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


# Nearest neighbours


def test_neighbours_are_exact_where_all_partitions_are_visited(spark):
    rng = np.random.default_rng(1)
    vectors = [rng.normal(size=5).round(1).tolist() for _ in range(60)] + [[1.0, 0.0, 0.0, 0.0, 0.0]] * 40
    odd = [None, [0.0] * 5, [1.0, None, 0.0, 0.0, 0.0], [float("nan")] * 5, [float("inf")] * 5, [1.0, 2.0], []]
    rows = [(i, v) for i, v in enumerate(vectors)] + [(200 + i, v) for i, v in enumerate(odd)] + [(None, vectors[0])]
    df = spark.createDataFrame(rows, "id long, v array<double>").withColumn("rank", F.lit("clashes"))
    got = {}
    for r in neighbours.search(df, F.col("id") % 10 == 0, "id", "v", k=4).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.id)
    x = np.array(vectors)
    for q in range(0, 100, 10):
        scores = (x * x[q]).sum(axis=1)
        assert got.pop(q) == sorted((i for i in range(100) if i != q), key=lambda i: (-scores[i], i))[:4]
    assert not got
    assert neighbours.search(df.limit(0), F.lit(True), "id", "v").count() == 0
    few = spark.createDataFrame([(1, [1.0]), (2, [2.0])], "id long, v array<double>")
    assert [(r.query_id, r.rank, r.id, r.score) for r in neighbours.search(few, F.col("id") == 1, "id", "v").collect()] == [(1, 1, 2, 2.0)]


def test_neighbours_of_an_id_that_is_repeated(spark):
    rows = [(20, [1.0, 0.0])] * 5 + [(21, [0.5, 0.0]), (22, [1.0, 0.0]), (23, [0.5, 0.0]), (22, [1.0, 0.0])]
    df = spark.createDataFrame(rows, "id long, v array<double>")
    found = neighbours.search(df, F.col("id") == 20, "id", "v", k=3).orderBy("rank")
    assert [(r.id, r.score) for r in found.collect()] == [(22, 1.0), (22, 1.0), (21, 0.5)]


def test_neighbours_recall_over_learned_partitions(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 16))
    x = centres[rng.integers(0, 30, 6000)] + 0.4 * rng.normal(size=(6000, 16))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, v array<double>")
    found = neighbours.search(df, F.col("id") % 50 == 0, "id", "v", k=10, sample=1500, partition_rows=500)
    got = Counter()
    for r in found.collect():
        exact = np.argsort(-(x @ x[r.query_id]) + np.where(np.arange(6000) == r.query_id, np.inf, 0))[:10]
        got[r.id in exact] += 1
    assert got[True] / 1200 >= 0.9
    label = neighbours.balanced_partitions(neighbours.nearest(x[:900], x[:900], 10, np.arange(900)), 9)
    assert set(np.bincount(label)) == {100}


# Packing


def test_packing_is_gapless_and_tight(spark):
    rng = random.Random(3)
    rows = [(i if i % 7 else None, rng.choice([5, 40, 90, 100, 33, rng.randint(1, 100)])) for i in range(500)]
    df = spark.createDataFrame(rows, "doc_id long, length long").withColumn("offset", F.lit("clashes"))
    placed = packing.pack(df, capacity=100, group_pieces=200).collect()
    assert Counter((r.doc_id, r.length) for r in placed) == Counter(rows)
    bins = {}
    for r in placed:
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for held in bins.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 100
    assert len(bins) <= 1.05 * sum(n for _, n in rows) / 100 + 3
    assert packing.pack(df.limit(0), capacity=100).count() == 0


def test_local_search_saves_a_bin():
    lengths = np.array([6, 5, 5, 4])
    bins = packing.improve([[0], [1, 3], [2]], lengths, 10)
    assert sorted(sum(lengths[b]) for b in bins) == [10, 10]
    for seed in range(20):
        lengths = np.random.default_rng(seed).integers(1, 70, 60)
        first = packing.best_fit(lengths, 100)
        better = packing.improve([list(b) for b in first], lengths, 100)
        assert len(better) <= len(first) and sorted(i for b in better for i in b) == list(range(60))
        assert max(lengths[b].sum() for b in better) <= 100


@pytest.mark.skipif(not TOKENIZERS, reason="no tokenizer files")
def test_token_pieces_equal_those_of_whole_texts(spark):
    from tokenizers import Tokenizer

    file = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    texts = [None, "", " \t\n", "It's THE end... really?!", "Éá ÀÉ. x y\x1cz 　語語。", "a" * 9000, "12,5% (ok). <|endoftext|> don't!' ,., ?", "w " * 5000]
    texts += ["<|ENDOFTEXT|> A<|EndOfText|>, <|endoftext|>.", "so...... ½. x², ①! ... A.B.C.; ß? ÀB."]
    got = rows_of(packing.token_pieces(spark.createDataFrame(list(enumerate(texts)), TEXTS), "doc_id", file, most=64))
    want = []
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want += [(i, at // 64, at, len(ids[at : at + 64]), zlib.crc32(np.array(ids[at : at + 64], dtype="<u4").tobytes())) for at in range(0, len(ids), 64)]
    assert got == sorted(want, key=repr)


@pytest.mark.skipif(not TOKENIZERS, reason="no tokenizer files")
def test_remembered_words_take_little_memory():
    import tracemalloc

    import pyarrow as pa

    tokenizer = packing.WordTokens(os.path.join(TOKENIZERS, "word_bpe_49k.json"))
    words = pa.array([f"word{i}" for i in range(50_000)])
    arrow = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        numbers = tokenizer.numbers(words)
        assert (tokenizer.numbers(words.slice(7)) == numbers[7:]).all()
        del numbers
        held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - arrow
    finally:
        tracemalloc.stop()
    assert held < 80 * len(words)


# Secrets


def test_secrets_of_fixed_formats_match_a_plain_scan(spark):
    texts = [
        None, "", 'é password = "abc123" token=x secret:token:abcdef Api_Key="zz.yy.xx"', "AKIA" + "Z9" * 8 + " AKIASHORT",
        "deadbeef" * 5 + " 0123", "passwd:'" + "AKIA" + "Q" * 16 + "' ünd token==12345", "apikey=" + "f0" * 20,
    ]
    found = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), TEXTS).withColumn("secrets", F.lit(1)))
    for r in found.collect():
        want = []
        for f in secrets.KEY_FORMATS:
            for m in re.finditer(f.pattern, r.text or ""):
                if len(m[f.group]) >= f.least:
                    want.append((m.start(), m.end(), f.kind))
        assert [(s.start, s.end, s.kind) for s in r.secrets if not s.kind.startswith("random")] == sorted(want, key=lambda s: (s[0], "assign access hex".split().index(s[2])))


def entropy(text):
    return -sum(n / len(text) * math.log2(n / len(text)) for n in Counter(text).values())


def test_random_strings_are_found_by_the_entropy_of_their_windows(spark):
    rng = random.Random(4)
    kind = next(c for c in secrets.RANDOM_CLASSES if c.kind == "random_base64")
    values = ["".join(rng.choice(kind.alphabet[: rng.choice([4, 12, 62])]) for _ in range(rng.randint(5, 60))) for _ in range(60)]
    df = spark.createDataFrame([(v,) for v in values], "v string").select("v", secrets.random_part(F.col("v"), kind).alias("part"))
    for r in df.collect():
        high = [i for i in range(len(r.v) - 19) if entropy(r.v[i : i + 20]) >= kind.bits - 1e-9]
        assert (r.part and tuple(r.part)) == ((high[0], high[-1] + 20) if high else None)
    key = "q7Zp2LmX9vTb4KsW8nRd3HcY"
    texts = [f"see {key} here", "id 123e4567-e89b-12d3-a456-426614174000", f"example{key}", "averyveryverylongwordwithoutdigits", "20200101202001012020"]
    got = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), TEXTS)).orderBy("doc_id")
    assert [[(s.start, s.end) for s in r.secrets] for r in got.collect()] == [[(4, 28)], [], [], [], []]
    clean = got.select(secrets.redact(F.col("text"), F.col("secrets"))).first()[0]
    assert clean == "see [secret] here"


def test_random_keys_are_found_whole(spark):
    rng = random.Random(11)
    lower, every = secrets.DIGITS + secrets.LOWER, secrets.DIGITS + secrets.LOWER + secrets.LOWER.upper()
    # Made-up keys; the dull ends have windows of low entropy.
    keys = ["".join(rng.choice(a) for _ in range(n)) for a in (lower, lower.upper()) for n in (20, 24, 32) for _ in range(50)]
    keys += ["a1a1a1a1a1a1" + "".join(rng.sample(a, 20)) + "b2b2b2b2b2b2" for a in (lower, every) for _ in range(20)]
    df = spark.createDataFrame([(i, f"see {k}, or sk-{k}.") for i, k in enumerate(keys)], TEXTS)
    clean = secrets.find_secrets(df).orderBy("doc_id").select(secrets.redact(F.col("text"), F.col("secrets"))).collect()
    missed = [k for k, (text,) in zip(keys, clean) if text not in ("see [secret], or sk-[secret].", "see [secret], or [secret].")]
    assert len(missed) <= len(keys) // 100


def test_addresses_paths_and_names_are_no_secrets(spark):
    rng = random.Random(14)
    words = "how to bake sourdough bread Reading userGuide HTTPServer python3 x86 64 2024 01 numpy core dist packages of 2nd API v2 getFontSize".split()
    plain = ["/".join(rng.choices(words, k=rng.randint(5, 12))) for _ in range(20)] + ["-".join(rng.choices(words, k=9)) for _ in range(20)]
    plain += [
        "https://example.org/2024/01/how-to-bake-sourdough-bread", "/usr/lib/python3/dist-packages/numpy/core.py", "LC_ALL_2_AND_MORE_settings-for_10_users",
        "https://docs.test/en/latest/api/user_guide/getting_started.html#section-2", "/var/log/nginx/access_log-20240131", "some_function_name_with_2_arguments",
        "//cdn.test/assets/js/vendor/jquery-3/dist/jquery-min-js", "com/test/app/HttpClientFactory2/createRequest", "covid19-vaccine-trial-results-2021-summary",
        "/home/ann/Documents/Taxes2023/final_version_3_really",
    ]
    # Made-up keys, some inside an address; they must still be found.
    keys = ["".join(rng.choice(secrets.DIGITS + secrets.LOWER + secrets.LOWER.upper() + "_-") for _ in range(40)) for _ in range(200)]
    texts = [*(f"see {p} today" for p in plain), *(f"see /files/{k} today" for k in keys)]
    found = [len(r.secrets) for r in secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), TEXTS)).orderBy("doc_id").collect()]
    assert len(plain) == 50 and not any(found[:50])
    assert sum(n > 0 for n in found[50:]) >= 196


# Mixing


def targets(sizes, weights=(5, 2, 1), most=3):
    """Share by weight, cut off what is too much and share it again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    held, left = {}, sum(sizes.values())
    while True:
        free = [s for s in order if s not in held]
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        full = [s for s in free if share[s] > most * sizes[s]]
        if not full:
            return held | share
        for s in full:
            held[s] = most * sizes[s]
            left -= held[s]


def test_mix_meets_its_targets(spark):
    rng = random.Random(5)
    sources = ["hot"] * 900 + ["b"] * 40 + ["a"] * 300 + [None] * 200 + ["é"] * 60
    rows = [(i, s, rng.choice([0, 1, 10, 30]), rng.choice([None, 0.5, 2.0])) for i, s in enumerate(sources)]
    df = spark.createDataFrame([*rows, rows[0]], "doc_id long, source string, size long, quality double").withColumn("target", F.lit("clashes"))
    mix = mixing.mix_sources(df, ["doc_id"], quality="quality")
    got = mix.collect()
    assert len(got) == len(rows) + 1 and rows_of(mix) == rows_of(mixing.mix_sources(df.repartition(5), ["doc_id"], quality="quality"))
    sizes = Counter()
    for _, s, n, _ in [*rows, rows[0]]:
        sizes[s] += n
    want = targets(sizes)
    taken = Counter()
    for r in got:
        taken[r.source] += r.copies * r.size
        assert r.source_size == sizes[r.source] and math.isclose(r.target, want[r.source]) and r.copies <= 3
    assert all(abs(taken[s] - want[s]) <= 30 for s in sizes)
    few = [r for r in got if r.source == "hot" and r.copies]
    drawn = Counter(r.quality for r in few)
    assert drawn[2.0] > drawn[0.5]  # twice as likely and half as likely
    assert mixing.mix_sources(df.limit(0), ["doc_id"]).count() == 0


def test_word_count(spark):
    texts = [None, "", " \t ", "a b c\x0bd", "x" * 9999]
    df = spark.createDataFrame(list(enumerate(texts)), TEXTS)
    assert [r[0] for r in df.orderBy("doc_id").select(mixing.word_count(F.col("text"))).collect()] == [0, 0, 0, 3, 1]


# Repeated passages


def test_repeats_are_those_of_brute_force(spark):
    rng = random.Random(6)
    base = ["".join(rng.choice("ab é") for _ in range(rng.randint(20, 400))) for _ in range(6)]
    rows = []
    for i in range(60):
        parts = [rng.choice(base) for _ in range(rng.randint(0, 5))]
        text = "".join(p[(a := rng.randrange(len(p))) : a + rng.randint(1, 150)] + rng.choice(["", "", "x", "y"]) for p in parts)
        rows.append((rng.choice([i, i, i, None, 5]), text if rng.random() < 0.95 else None))
    last = 2**63 - 1
    encoded = [(last if i is None else i, (t or "").encode()) for i, t in rows]
    least = {}
    for i, t in encoded:
        for p in range(len(t) - 49):
            least[t[p : p + 50]] = min(least.get(t[p : p + 50], i), i)
    want = []
    for i, t in encoded:
        gone = np.zeros(len(t), dtype=bool)
        for p in range(len(t) - 49):
            gone[p : p + 50] |= least[t[p : p + 50]] < i
        edges = np.flatnonzero(np.diff(np.r_[False, gone, False])).reshape(-1, 2).tolist()
        want.append((i, len(t), edges, bytes(np.frombuffer(t, np.uint8)[~gone])))
    df = spark.createDataFrame(rows, TEXTS).withColumn("kept", F.lit(1))
    found = repeats.remove_repeats(df, "doc_id", bucket_bytes=2000).collect()
    got = [(last if r.doc_id is None else r.doc_id, r.n_bytes, [[s.start, s.end] for s in r.removed], bytes(r.kept)) for r in found]
    assert sorted(got) == sorted(want) and any(w[2] for w in want)
    assert repeats.remove_repeats(df.limit(0), "doc_id").count() == 0


def test_a_frequent_line_does_not_fill_one_index(spark, monkeypatch):
    rng = random.Random(12)
    word = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    line, near = "this line of some sixty bytes stands in every document here. ", [word(25) for _ in range(40)]
    texts = [word(60) + rng.choice(near) + line[: rng.choice([30, 61])] + rng.choice(near) + word(60) for _ in range(600)]
    df = spark.createDataFrame(list(enumerate(texts)), TEXTS)
    spans = lambda: rows_of(repeats.remove_repeats(df, "doc_id", bucket_bytes=20_000).select("doc_id", "removed", "kept"))
    want, index = spans(), repeats._shared_parts

    def bounded(table, shared):
        assert sum(map(len, table["text"].to_pylist())) <= 6_000
        return index(table, shared)

    monkeypatch.setattr(repeats, "_shared_parts", bounded)
    monkeypatch.setattr(repeats, "INDEX_BYTES", 2_000)
    monkeypatch.setattr(repeats, "ANCHOR_INDEX_BYTES", 4_000, raising=False)
    assert spans() == want and sum(len(removed) > 0 for _, removed, _ in want) > 300


# SimHash


def test_near_duplicates_are_those_of_all_pairs(spark):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(40):
        text = [rng.choice(words) for _ in range(rng.choice([1, 3, 80, 400]))]
        for copy in range(rng.randint(1, 4)):
            rows.append((len(rows) + 1, " ".join(w if rng.random() > 0.004 * copy else "new" for w in text)))
    rows += [(None, rows[0][1]), (5, rows[9][1]), (900, None), (901, " "), (902, "x" * 5000)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, TEXTS).withColumn("code", F.lit(1)), "doc_id").collect()
    codes = [simhash.text_fingerprint(t) for _, t in rows]
    root = list(range(len(rows)))
    for _ in rows:
        root = [min(root[k] for k in range(len(rows)) if bin((codes[i] ^ codes[k]) % 2**64).count("1") <= 4) for i in range(len(rows))]
    least = {r: min((rows[i][0] for i in range(len(rows)) if root[i] == r and rows[i][0] is not None), default=None) for r in root}
    assert sorted(map(repr, ((r.doc_id, r.code, r.component) for r in got))) == sorted(repr((i, c, least[r])) for (i, _), c, r in zip(rows, codes, root))


def test_gray_order_index_with_a_dense_cluster(spark):
    rng = np.random.default_rng(8)
    near = np.unique(np.uint64(0xF0F0F0F012345678) ^ (np.uint64(1) << rng.integers(0, 64, 3000).astype(np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 3000).astype(np.uint64)))
    codes = np.unique(np.r_[near, rng.integers(0, 2**63, 3000, dtype=np.uint64)])
    df = spark.createDataFrame([(int(c),) for c in codes.view(np.int64)], "code long")
    for rows in (200_000, 100):  # the second deals the cluster over many tasks
        roots = components(simhash.fingerprint_links(df, group_rows=rows))
        assert roots.where("node = root").count() == 1 and roots.count() == len(near)


def test_components(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(100, 99), (99, 98), (98, 98), (None, 3), (7, None), (50, 51), (51, 50)]
    got = {r.node: r.root for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {98: 98, 99: 98, 100: 98, 50: 50, 51: 50}


# Web archives


def test_archives_give_back_what_was_written(spark, tmp_path):
    warc.register(spark)
    big = "<p>" + "é" * 100_000 + "</p>"
    pages = [(3, "http://a/\r\nX: y", big), (1, "u", big), (2, None, None), (4, "u", "short"), (5, "u", "short"), (None, "u", big), (1, "u", big)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("payload", F.col("html").cast("binary"))
    marked = warc.mark_revisits(df, "page_id", "payload")
    assert Counter(r.record_type for r in marked.collect()) == {"response": 5, "revisit": 2}
    records = marked.select(F.col("page_id").cast("string").alias("record_id"), "record_type", F.col("url").alias("target_uri"), "payload_digest", F.col("refers_to").cast("string"), "payload")
    records.na.fill("none", ["record_id"]).write.format("warc").option("fileBytes", 1000).mode("append").save(str(tmp_path))
    read = spark.read.format("warc").load(str(tmp_path))
    got = read.where("record_type = 'response'").collect()
    assert Counter((r.record_id, bytes(r.payload)) for r in got) == Counter({("1", big.encode()): 2, ("2", b""): 1, ("4", b"short"): 1, ("5", b"short"): 1})
    again = read.where("record_type in ('revisit') and refers_to = '1'").select("record_id", "payload_bytes", "payload_digest").collect()
    assert {(r.record_id, r.payload_digest) for r in again} == {("3", hashlib.sha256(big.encode()).hexdigest()), ("none", hashlib.sha256(big.encode()).hexdigest())}
    assert spark.read.format("warc").schema("record_id string").load(str(tmp_path)).count() == 7


def test_archives_of_other_writers(spark, tmp_path):
    import gzip

    warc.register(spark)
    plain = b"WARC/1.0\r\nWARC-Type: metadata\r\nWARC-Record-ID: <urn:x>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    (tmp_path / "a.warc").write_bytes(plain * 3)
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(plain) * 2)
    (tmp_path / "ignored.txt").write_bytes(b"x")
    read = spark.read.format("warc").load(str(tmp_path))
    assert [bytes(r.payload) for r in read.collect()] == [b"hello"] * 5
    assert read.where("record_type = 'response'").count() == 0


# Fingerprints


def test_digests_tell_edited_from_other_texts():
    rng = random.Random(9)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(2000)]
    text = lambda: " ".join(rng.choice(words) for _ in range(600)).encode()
    a, b = text(), text()
    code = digest.digest(a)
    assert digest.likeness(code, digest.digest(a)) == 1.0
    edited = digest.digest(a[: len(a) // 2] + b[: len(b) // 2])
    assert 1 > digest.likeness(code, edited) > digest.likeness(code, digest.digest(b)) >= 0
    assert digest.digest(b"") != digest.digest(b"a") != digest.digest(b"b")
    assert digest.likeness(digest.digest(b"a"), code) == 0.0


def test_every_row_is_followed_by_the_next(spark):
    ids = [*range(0, 400, 3), 7, 7, None]
    df = spark.createDataFrame([(i, str(i)) for i in ids], TEXTS)

    def pairs(batches):
        import pyarrow as pa

        keys = [k for b in batches for k in zip(b["_key"].to_pylist(), b["_guest"].to_pylist())]
        found = [(a, b) for (a, guest), (b, _) in zip(keys, keys[1:]) if not guest]
        yield pa.RecordBatch.from_pydict({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    order = sorted(-(2**63) if i is None else i for i in ids)
    for ranges in (1, 7):
        got = ranged(df, "doc_id", ranges).mapInArrow(pairs, "a long, b long").collect()
        assert sorted(map(tuple, got)) == sorted(zip(order, [*order[1:], order[0]]))
    assert ranged(df.limit(0), "doc_id", 3).count() == 0


# Page texts

PAGES = {
    "article": (
        "<header><h1>Site</h1></header><article><header><h1>Title</h1></header><p>One &lt;b&gt; &amp; two&nbsp;x<br>y</p>"
        "<aside>A long advert that ends like a sentence.</aside><div class='share'>Share this</div><ul><li>first point</li></ul>"
        "<p hidden>unseen</p><script>var x = '<p>no</p>'</script></article><footer>end</footer>",
        "Title\nOne <b> & two x y\nfirst point",
    ),
    "no semantic tags": (
        "<div id=top><a href=/>Home</a> <a href=/b>News</a></div><div><h2>A title here</h2><p>The first long paragraph has many words in it, so "
        "that it looks like the prose that it is, and then it ends.<p>Short.<p>Another long paragraph follows with <a href=x>a link</a> and "
        "plenty of other words that make it look like content.</div><div class=comments><p>A comment long enough to look like content, but it is "
        "written by a reader.</div><form><p>Fill in your name here to get our letter every week.</form>",
        "A title here\nThe first long paragraph has many words in it, so that it looks like the prose that it is, and then it ends.\nShort.\n"
        "Another long paragraph follows with a link and plenty of other words that make it look like content.",
    ),
    "sections named after their titles": (
        "<nav><a href=/>Home</a></nav><article><h1>Title</h1><section id='related-work'><h2 id='related'>Related work</h2><p>Others did it.</p></section>"
        "<section id='social-policy'><div class='content'><h2 id='menu'>Menu</h2><p>Soup</p></div></section><div class='share'>Share this</div></article>"
        "<div id='related'>More to read</div>",
        "Title\nRelated work\nOthers did it.\nMenu\nSoup",
    ),
    "lists of links": (
        "<ul><li><a href=/>Home</a></li><li><a href=/n>News</a></li></ul><article><p>Text.</p><ul><li><a href=a>Smith</a></li><li><a href=b>Jones</a></li>"
        "</ul></article><main><section id='notice'><h2>Notice</h2><p>Give it in time.</p></section><div id='sidebar'><p>Aside.</p></div></main>",
        "Text.\nSmith\nJones\nNotice\nGive it in time.",
    ),
    "broken": ("<article><p>a < b <i title='x>open<!-- never closed", "a < b open"),
    "empty": ("", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    page, text = PAGES[name]
    assert html_text.main_text(page) == text


def test_main_text_column(spark):
    df = spark.createDataFrame([(None,), (PAGES["article"][0],)], "html string")
    assert sorted(r[0] for r in df.select(html_text.extract(F.col("html"))).collect()) == ["", PAGES["article"][1]]


def test_minimum_cut_is_minimal():
    rng = random.Random(10)
    for _ in range(200):
        n = rng.randint(1, 8)
        scores = [rng.uniform(-2, 2) for _ in range(n)]
        edges = {(a, b): rng.uniform(0, 1.5) for a in range(n) for b in range(a + 1, n) if rng.random() < 0.5}

        def cost(label):
            own = sum(max(0, -s) if kept else max(0, s) for s, kept in zip(scores, label))
            return own + sum(w for (a, b), w in edges.items() if label[a] != label[b])

        best = min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(2**n))
        assert math.isclose(cost(html_text.minimum_cut(scores, edges)), best, abs_tol=1e-6)


# Languages


def test_numbers_and_marks_are_no_letters():
    assert language.only_letters("½²①Ⅷ٣7_-é語ß a\n𝟙🄌𐄇𝒳") == "é語ßa\n𝒳"


def test_forward_pass_sums_all_segmentations():
    table = language.PieceTable(["a", "b", "ab", "ba", "aba"])
    chances = np.random.default_rng(11).dirichlet(np.ones(5), 2).T
    chance = lambda piece: chances[table.pieces.index(piece)] if piece in table.pieces else np.full(2, language.UNSEEN if len(piece) == 1 else 0.0)

    def total(word):
        return sum((chance(word[:i]) * total(word[i:]) for i in range(1, len(word) + 1)), np.zeros(2)) if word else np.ones(2)

    words = ["abab", "", "b", "abaxba", "aaaa", "babab"]
    assert np.allclose(np.exp(language.word_scores(table, words, chances)), [total(w) for w in words])


def test_languages_are_told_apart(spark):
    rng = random.Random(12)
    syllables = {"xx": ["ka", "to", "mi", "ra"], "yy": ["ost", "ig", "en", "ka"]}
    text = lambda lang, n: " ".join("".join(rng.choice(syllables[lang]) for _ in range(3)) for _ in range(n))
    rows = [(i, text(lang, 40), lang) for i, lang in enumerate(["xx", "yy"] * 60)]
    df = spark.createDataFrame([*rows, (900, None, "xx"), (901, text("xx", 5), None)], f"{TEXTS}, lang string")
    pieces = sorted({s[a:b] for k in syllables.values() for s in k for a in range(3) for b in range(a + 1, 4) if s[a:b]})
    model = language.train(df.where("doc_id % 5 != 0"), pieces)
    asked = [(i, t, lang) for i, t, lang in rows if i % 5 == 0] + [(1000, None, "und"), (1001, "12 !?", "und"), (1002, text("yy", 900).replace(" ", ""), "yy")]
    got = spark.createDataFrame(asked, f"{TEXTS}, lang string").select("lang", language.identify(F.col("text"), model).alias("p")).collect()
    assert all(r.p["lang"] == r["lang"] and 0 <= r.p["score"] <= 1 for r in got)
    none = language.train(df.limit(0), pieces)
    assert df.select(language.identify(F.col("text"), none)["lang"]).distinct().collect()[0][0] == "und"


def test_copies_of_a_text_teach_a_language_once(spark):
    texts = [f"ab{chr(97 + i % 26)} ba{chr(97 + i // 26)}" for i in range(200)]
    once = spark.createDataFrame([(t, "x") for t in texts], "text string, lang string")
    often = once.union(spark.createDataFrame([(texts[0], "x")] * 3000, once.schema))
    pieces = ["a", "ab", "b", "ba", "c"]
    assert np.allclose(*[language.train(df, pieces, sample=1000).chances for df in (once, often)])
