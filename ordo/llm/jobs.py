"""Jobs that apply the corpus operators to whole tables, each with its production settings.

Every job takes ``(spark, base_dir)`` and returns its result as a DataFrame.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordo.llm import digest, html_text, language, mixing, neighbours, packing, quality, repeats, secrets, simhash, warc, whitening
from ordo.llm.common import broadcast_if_small, ranged, settled
from ordo.session import fresh_path, read_table

#: How much likelier than an unrated document one of quality 0 or 1 is to be drawn next.
QUALITY_WEIGHTS = (0.5, 2.0)


def _joined(spans, kinds: list[str] | None = None):
    """Spans as ``kind:start:end``, comma-joined; ``kinds`` keeps only these."""
    if kinds is not None:
        spans = F.filter(spans, lambda s: s["kind"].isin(kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document: counts per fixed format, a digest of those spans, and all spans."""
    found = secrets.find_secrets(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    kinds = [f.kind for f in secrets.KEY_FORMATS]
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(_joined(F.col("secrets"), kinds), 256).alias("base_sha256"),
        _joined(F.col("secrets")).alias("spans"),
    )


def rated(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with a ``quality`` weight from their ratings; unrated documents weigh 1."""
    low, high = QUALITY_WEIGHTS
    ratings = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("rating"))
    ratings = broadcast_if_small(ratings.transform(settled))
    return (
        docs.join(ratings.withColumnRenamed("doc_id", "rated_id"), F.col("doc_id") == F.col("rated_id"), "left")
        .withColumn("quality", F.when(F.col("rating") == 1, high).when(F.col("rating") == 0, low).otherwise(1.0))
        .drop("rated_id", "rating")
    )


def document_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words a mix of all sources, weighted 5 to 2 to 1, takes from every document."""
    docs = read_table(spark, base_dir, "documents")
    drawn = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("content"))
    # Only the sizes are kept for the second reading, not the texts.
    sized = rated(drawn, read_table(spark, base_dir, "labels")).transform(settled)
    mixed = mixing.mix_sources(sized, identity=["doc_id", "content"], quality="quality")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def learned_languages(docs: DataFrame, pieces_file: str | None = None) -> language.LanguageModel:
    """A language model fitted on the labelled documents whose id is not held out."""
    pieces = language.vocabulary_pieces(pieces_file or tokenizer_path("piece_bpe_32k.model"))
    return language.train(docs.where(~held_out()), pieces)


def held_out():
    """Whether a document belongs to the fifth that is kept for measuring; null ids don't."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, predicted from its whole text."""
    docs = read_table(spark, base_dir, "documents")
    found = docs.select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), language.identify(F.col("text"), learned_languages(docs)).alias("found")
    )
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near-duplicates."""
    found = simhash.near_duplicates(read_table(spark, base_dir, "documents"), "doc_id")
    return found.select("doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), F.col("component").alias("component_id"))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in ``folder``, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document's tokens lie when all documents are packed into sequences of 2048."""
    docs = read_table(spark, base_dir, "documents")
    pieces = packing.token_pieces(docs, "doc_id", tokenizer_path("word_bpe_49k.json")).transform(settled)
    placed = packing.pack(pieces)
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


#: Documents per range when each document is compared with its successor.
RANGE_DOCUMENTS = 4_096


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fuzzy fingerprints of every document, of an edited copy, and how like the next document it is.

    The copy's second half is replaced by the beginning of the document with
    the next larger id, so it shows how far half a text changes a fingerprint.
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    ranges = max(1, docs.count() // RANGE_DOCUMENTS)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            rows = []
            for doc_id, text, guest in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "_guest"))):
                text = text or ""
                code = digest.digest(text.encode())
                if last is not None:
                    own_id, own, own_code = last
                    half = len(own) // 2
                    edited = (own[: len(own) - half] + text[:half]).encode()
                    changed = digest.digest(edited)
                    rows.append(
                        (own_id, len(own), hashlib.sha256(edited).hexdigest(), own_code, changed, digest.likeness(own_code, changed), digest.likeness(own_code, code))
                    )
                last = None if guest else (doc_id, text, code)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 7, types)], names=names)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    return ranged(docs, "doc_id", ranges).mapInArrow(
        compare,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every page to WARC archives, repeated payloads as revisits, and list what the archives hold."""
    warc.register(spark)
    pages = read_table(spark, base_dir, "pages").select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    name = lambda page: F.concat(F.lit("urn:page:"), F.coalesce(page.cast("string"), F.lit("none")))
    number = lambda record: F.expr(f"try_cast(substring({record}, 10) as long)")
    folder = fresh_path(spark, "archives")
    warc.mark_revisits(pages, "page_id", "payload").select(
        name(F.col("page_id")).alias("record_id"),
        "record_type",
        F.col("url").alias("target_uri"),
        "payload_digest",
        name(F.col("refers_to")).alias("refers_to"),
        "payload",
    ).write.format("warc").mode("append").save(folder)
    read = spark.read.format("warc").load(folder)
    return read.select(
        number("record_id").alias("page_id"),
        "payload_bytes",
        # What was stored is hashed again; a revisit has only its header to go by.
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type",
        number("refers_to").alias("refers_to"),
    )


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page, without menus, notices, adverts, forms and comments."""
    pages = read_table(spark, base_dir, "pages")
    return pages.select("page_id", "url", html_text.extract(F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, searched among all."""
    found = neighbours.search(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0, "vec_id", "embedding", k=20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def embedding_axes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding on the four main axes of all distinct ones, each axis scaled to unit variance."""
    return whitening.whiten(read_table(spark, base_dir, "embeddings"), "vec_id", "embedding")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether rules learned from the rated ones keep it."""
    judged = quality.judge(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the passages of 50 bytes or more that earlier ones have."""
    left = repeats.remove_repeats(read_table(spark, base_dir, "documents"), "doc_id")
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return left.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
