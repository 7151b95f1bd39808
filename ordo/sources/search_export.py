"""Export rows as search documents.

Each row becomes one JSON document (null fields are left out, numbers stay
numbers). With the default ``format="ndjson"`` the documents are written in
the bulk-index text format under ``{target}/{index}`` (one new folder per
export, never overwriting an earlier one): every output value holds an
action line naming the index, followed by the document line, so the two stay
adjacent in any split of the files. Unless ``id_col`` names an id column,
no document id is set, so repeated rows become separate documents. With
``format="org.elasticsearch.spark.sql"`` the search connector (which must be on
the classpath) sends the documents to the cluster named by ``target``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def documents(df: DataFrame, id_col: str | None = None) -> DataFrame:
    """One ``doc`` JSON string per row (and ``_id`` when ``id_col`` is given)."""
    fields = [F.col(c) for c in df.columns if c != id_col]
    out = df.select(F.to_json(F.struct(*fields)).alias("doc"))
    if id_col is not None:
        out = df.select(F.col(id_col).cast("string").alias("_id"), F.to_json(F.struct(*fields)).alias("doc"))
    return out


def export_documents(
    df: DataFrame,
    index: str,
    target: str,
    id_col: str | None = None,
    format: str = "ndjson",
) -> DataFrame:
    """Send every row of ``df`` to ``index`` once and return the documents sent."""
    if format == "org.elasticsearch.spark.sql":
        writer = df.write.format(format).mode("append").option("es.nodes", target)
        writer = writer.option("es.index.auto.create", "true")
        if id_col is not None:
            writer = writer.option("es.mapping.id", id_col)
        writer.save(index)
        return documents(df, id_col)
    if format != "ndjson":
        raise ValueError(f"unsupported export format {format!r}")
    docs = documents(df, id_col)
    meta = [F.lit(index).alias("_index")]
    if id_col is not None:
        meta.append(F.col("_id").alias("_id"))
    action = F.to_json(F.struct(F.struct(*meta).alias("index")))
    bulk = docs.select(F.concat(action, F.lit("\n"), F.col("doc")).alias("value"))
    folder = f"{target}/{index}/batch={uuid.uuid4().hex}"
    bulk.write.mode("errorifexists").text(folder)
    return read_documents(df.sparkSession, folder, df.drop(id_col) if id_col else df)


def read_documents(spark: SparkSession, folder: str, like: DataFrame) -> DataFrame:
    """The documents of bulk-index text in ``folder`` as ``doc`` JSON strings.

    Lines are parsed with the schema of the exported rows (``like``) plus the
    action field, so no type inference pass is needed; action lines are
    dropped and each document is serialised again in the rows' field order.
    """
    action = T.StructField("index", T.StructType([T.StructField("_index", T.StringType())]))
    schema = T.StructType([*like.schema.fields, action])
    lines = spark.read.schema(schema).json(folder)
    return lines.where(F.col("index").isNull()).select(
        F.to_json(F.struct(*[F.col(c) for c in like.columns])).alias("doc")
    )
