"""Turn raw documents into packed training sequences.

The stages run in order, each on everything that its predecessor kept:

1. documents in no recognisable language go;
2. of near-duplicate documents one stays;
3. secrets in the texts are blotted out;
4. sources are mixed to their target weights, so documents may go or repeat;
5. what is left is packed into sequences.

A stage takes ``(spark, docs, base_dir)``. All but the last return the columns
of ``documents``. Null ids, null texts, repeated rows and empty tables pass
through as each stage's function says.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordo.llm import jobs, language, mixing, packing, secrets, simhash
from ordo.llm.common import settled
from ordo.session import fresh_path, read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents of undetermined language: null texts and those without letters.

    Languages are learned from the documents' own labels; without any, none is known and all go.
    """
    found = language.identify(F.col("text"), jobs.learned_languages(docs))
    judged = docs.select(*COLUMNS, found.alias("found"))
    return judged.where(F.col("found.lang") != language.UNDETERMINED).select(*COLUMNS)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates; null ids come last.

    Of rows repeated in full one stays; rows that share only their id are told
    apart by their text.
    """
    keyed = docs.select(*COLUMNS, F.xxhash64("doc_id", "text").alias("row_key"))
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    groups = simhash.near_duplicates(keyed.withColumn("name", name), "name")
    kept = groups.where("name = component").select(F.col("name.row_key").alias("row_key")).distinct()
    copy = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    return keyed.join(kept, "row_key").withColumn("copy", copy).where("copy = 1").select(*COLUMNS)


def blot_out_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mark; all documents stay."""
    found = secrets.find_secrets(docs.select(*COLUMNS))
    clean = found.withColumn("text", secrets.redact(F.col("text"), F.col("secrets")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take each document as often as the mix of its source says: never, once or up to three times."""
    sized = docs.select(*COLUMNS, mixing.word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("content"))
    rated = jobs.rated(sized, read_table(spark, base_dir, "labels"))
    mixed = mixing.mix_sources(rated, identity=["doc_id", "content"], quality="quality")
    return mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut the documents' tokens into pieces and give each piece its place in a sequence."""
    pieces = packing.token_pieces(docs, "doc_id", jobs.tokenizer_path("word_bpe_49k.json")).transform(settled)
    return packing.pack(pieces)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("secrets", blot_out_secrets),
    ("source mixing", mix_to_weights),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the table ``documents``; what a stage keeps is written before the next one reads it."""
    docs = read_table(spark, base_dir, "documents")
    folder = fresh_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES[:-1], start=1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, base_dir)
