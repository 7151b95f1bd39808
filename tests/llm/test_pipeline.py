"""The corpus pipeline on small tables with nulls, repeats and secrets; all rows are made up for the tests."""

import os
import random

import pytest

import corpus_pipeline

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rng = random.Random(1)
    text = lambda: " ".join(rng.choice("the of and to in is was that for it with as his on be".split()) + rng.choice("aeiou") for _ in range(120))
    rows = [(i, text(), "en", f"s{i % 3}", 5) for i in range(60)]
    rows += [(100, rows[0][1], "en", "s0", 5), rows[1], (None, text(), None, None, None), (101, None, "en", "s1", 0), (102, "...", "en", "s1", 3)]
    rows += [(103, text() + " password=hunter2hunter2", "en", "s2", 5)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 1), (1, 0), (None, 1), (2, None)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages(spark, base):
    docs = spark.read.parquet(f"{base}/documents.parquet")
    known = corpus_pipeline.keep_known_languages(spark, docs, base)
    assert {r.doc_id for r in docs.collect()} - {r.doc_id for r in known.collect()} == {101, 102}
    single = corpus_pipeline.keep_one_of_near_duplicates(spark, known, base)
    assert sorted(str(r.doc_id) for r in single.collect()) == sorted(map(str, [*range(60), None, 103]))
    clean = corpus_pipeline.blot_out_secrets(spark, single, base)
    assert clean.where("doc_id = 103").first().text.endswith(" [secret]") and clean.count() == 62
    mixed = corpus_pipeline.mix_to_weights(spark, clean, base)
    assert mixed.columns == docs.columns and 0 < mixed.count()
    assert mixed.groupBy("doc_id").count().agg({"count": "max"}).first()[0] <= 3


def test_run(spark, base):
    packed = corpus_pipeline.run(spark, base)
    assert packed.count() > 0 and packed.groupBy("sequence_id").sum("length").agg({"sum(length)": "max"}).first()[0] <= 2048
    empty = spark.read.parquet(f"{base}/documents.parquet").limit(0)
    assert all(stage(spark, empty, base).count() == 0 for _, stage in corpus_pipeline.STAGES)
