"""Approximate nearest neighbours by inner product over learned partitions.

On a bounded sample, the graph of nearest neighbours is cut into partitions of
equal size that keep neighbours together. A small softmax classifier then
learns, from a vector alone, in which partitions its neighbours lie. It assigns
every row to its likeliest partition and sends every query to several. How
many is measured on sampled queries that the classifier has not seen, so the
search adapts to data with much structure or none. Within the partitions
visited all rows are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_ROWS = 8_192
PARTITION_ROWS = 4_096
MOST_PARTITIONS = 128
#: Share of true neighbours that sampled queries must find when the number of partitions to visit is set.
RECALL = 0.96
#: Rows, and queries, that one task compares at a time.
BLOCK_ROWS = 16_384


@dataclass
class Router:
    """Weights of the classifier, a row per input and one for the bias, and the partitions to visit."""

    weights: np.ndarray
    visits: int

    def rank(self, vectors: np.ndarray, most: int) -> np.ndarray:
        """The ``most`` likeliest partitions of each vector, likeliest first."""
        return np.argsort(-(_inputs(vectors) @ self.weights), axis=1, kind="stable")[:, :most]


def _inputs(vectors: np.ndarray) -> np.ndarray:
    """Directions, with a one for the bias."""
    return np.c_[vectors / np.linalg.norm(vectors, axis=1, keepdims=True), np.ones(len(vectors))]


def nearest(queries: np.ndarray, rows: np.ndarray, k: int, own: np.ndarray) -> np.ndarray:
    """Indices of each query's ``k`` rows of largest inner product without row ``own``."""
    found = np.empty((len(queries), k), dtype=np.int64)
    for at in range(0, len(queries), 512):
        scores = queries[at : at + 512] @ rows.T
        scores[np.arange(len(scores)), own[at : at + 512]] = -np.inf
        found[at : at + 512] = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    return found


def balanced_partitions(near: np.ndarray, parts: int, seed: int = 0, rounds: int = 40) -> np.ndarray:
    """Cut a neighbour graph into ``parts`` of equal size, keeping neighbours together.

    Nodes are exchanged between two partitions in pairs, those with the most
    to gain first, so sizes never change.
    """
    n, k = near.shape
    ends = np.r_[np.repeat(np.arange(n), k), near.ravel()], np.r_[near.ravel(), np.repeat(np.arange(n), k)]
    label = np.random.default_rng(seed).permutation(np.arange(n) % parts)
    best = (-1, label)
    for turn in range(rounds):
        held = np.bincount(ends[0] * parts + label[ends[1]], minlength=n * parts).reshape(n, parts)
        inside = held[np.arange(n), label]
        if inside.sum() > best[0]:
            best = (inside.sum(), label.copy())
        gain = held - inside[:, None]
        gain[np.arange(n), label] = np.iinfo(np.int64).min
        to = gain.argmax(axis=1)
        gain = gain[np.arange(n), to]
        # All at once would let neighbours swap past each other; half of them wait in turn.
        moving = (gain > 0) & ((np.arange(n) * 2654435761 + turn * 40503 >> 7) % 2 == 0)
        order = np.flatnonzero(moving)[np.argsort(-gain[moving], kind="stable")]
        pair = label[order] * parts + to[order]
        back = to[order] * parts + label[order]
        ranked = np.argsort(pair, kind="stable")
        place = np.empty(len(order), dtype=np.int64)
        sizes = np.bincount(pair, minlength=parts * parts)
        place[ranked] = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        swapped = order[place < sizes[back]]
        if not len(swapped):
            break
        label[swapped] = to[swapped]
    return best[1]


def fit_router(vectors: np.ndarray, parts: int, k: int, recall: float = RECALL, seed: int = 0) -> Router:
    """Partition a sample's neighbour graph, learn to predict it, and set the visits to reach ``recall``."""
    n, dims = vectors.shape
    k = min(k, n - 1)
    if parts < 2 or k < 1:
        return Router(np.zeros((dims + 1, 1)), 1)
    near = nearest(vectors, vectors, k, np.arange(n))
    label = balanced_partitions(near, parts, seed)
    target = np.bincount((np.repeat(np.arange(n), k + 1) * parts + label[np.c_[np.arange(n), near].ravel()]), minlength=n * parts)
    target = target.reshape(n, parts) / (k + 1)
    unseen = np.arange(n) % 8 == 0
    x, y = _inputs(vectors), target
    weights, mean, square = np.zeros((dims + 1, parts)), 0.0, 0.0
    for step in range(1, 301):
        logits = x[~unseen] @ weights
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        slope = x[~unseen].T @ (chance - y[~unseen]) / len(chance) + 1e-5 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    router = Router(weights, parts)
    ranked = router.rank(vectors, parts)
    place = np.argsort(ranked[unseen], axis=1)
    visit = np.take_along_axis(place, ranked[:, 0][near[unseen]], axis=1)
    found = np.cumsum(np.bincount(visit.ravel(), minlength=parts)) / visit.size
    return Router(weights, min(parts, int(np.searchsorted(found, recall)) + 1))


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(len(vectors), -1)


def _routes(vector: Column, router: Router, most: int) -> Column:
    def rank(vectors: pa.Array) -> pa.Array:
        if not len(vectors):
            return pa.array([], pa.list_(pa.int32()))
        found = router.rank(_matrix(vectors), most).astype(np.int32)
        return pa.ListArray.from_arrays(np.arange(0, found.size + 1, found.shape[1], dtype=np.int32), found.ravel())

    return F.arrow_udf(rank, "array<int>")(vector)


def _best(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The ``k`` best rows of a block for each query of a block, ties to the smaller id."""
    ids, vectors = np.asarray(rows["id"]), _matrix(rows["vector"])
    # A row stays if fewer than k equal vectors come before it, not counting those of any one id, which may be the query's own.
    order = np.lexsort((ids, *vectors.T))
    ids, vectors = ids[order], vectors[order]
    new = np.r_[True, (vectors[1:] != vectors[:-1]).any(axis=1)]
    since = lambda begins: np.arange(len(ids)) - np.maximum.accumulate(np.where(begins, np.arange(len(ids)), 0))
    copies = since(new | np.r_[True, ids[1:] != ids[:-1]])
    block = np.cumsum(new) * (len(ids) + 1)
    of_one_id = np.maximum.accumulate(block + copies + 1) - block
    kept = (since(new) - of_one_id < k) & (copies < k)
    ids, vectors = ids[kept], vectors[kept]
    names, wanted = np.asarray(queries["id"]), _matrix(queries["vector"])
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for at in range(0, len(names), 256):
        scores = wanted[at : at + 256] @ vectors.T
        scores[names[at : at + 256, None] == ids[None]] = -np.inf
        most = min(k, len(ids))
        # Scores of equal vectors may differ in the last bits here, so near ties stay in until they are summed alike.
        least = -np.partition(-scores, most - 1, axis=1)[:, most - 1]
        slack = 1e-12 * (1 + np.abs(np.where(np.isfinite(least), least, 0.0)))
        query, row = np.nonzero((scores >= (least - slack)[:, None]) & np.isfinite(scores))
        exact = (wanted[at + query] * vectors[row]).sum(axis=1)
        order = np.lexsort((ids[row], -exact, query))
        query, row, exact = query[order], row[order], exact[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        kept = place < k
        out.append((names[at + query[kept]], ids[row[kept]], exact[kept]))
    query, row, score = (np.concatenate(c) for c in zip(*out)) if out else (np.array([], int), np.array([], int), np.array([], float))
    return pa.table({"query_id": query, "id": row, "score": score})


def search(
    df: DataFrame,
    queries: Column,
    identity: str,
    vector: str,
    k: int = 20,
    sample: int = SAMPLE_ROWS,
    partition_rows: int = PARTITION_ROWS,
    recall: float = RECALL,
) -> DataFrame:
    """For each row that ``queries`` selects, about its ``k`` rows of largest inner product.

    Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score`` (double).
    Every row is a candidate for every query but those with its own id. Ties
    go to the smaller id; with fewer than ``k`` candidates all are returned.
    Left out are rows without an id and vectors that are null, zero, of another
    length than most, or hold null or non-finite numbers. Of queries repeated
    with one id, the smallest vector counts; other repeated rows are candidates
    each. Partitions with many rows or queries are dealt over several tasks.
    """
    value = F.col(vector).cast("array<double>")
    sound = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = df.where(F.col(identity).isNotNull() & sound).select(
        F.col(identity).cast("long").alias("id"), value.alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks")
    )
    sizes = rows.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    result = "query_id long, id long, score double"
    if sizes is None:
        return df.sparkSession.createDataFrame([], "query_id long, rank int, id long, score double")
    rows = rows.where(F.size("vector") == sizes["dims"])
    parts = min(MOST_PARTITIONS, sizes["count"] // partition_rows, sample // 64)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drawn = [b for b in batches if b.num_rows]
        table = pa.Table.from_batches(drawn).sort_by("id") if drawn else None
        router = fit_router(_matrix(table["vector"]), parts, k, recall) if drawn else Router(np.zeros((sizes["dims"] + 1, 1)), 1)
        yield pa.RecordBatch.from_pydict({"weights": pa.array([router.weights.ravel().tolist()]), "visits": [router.visits]})

    drawn = F.pmod(F.xxhash64("id", "vector"), F.lit(1_000_003)) < 1_000_003 * min(1.0, sample / sizes["count"])
    fitted = rows.where(drawn).select("id", "vector").repartition(1).mapInArrow(fit, "weights array<double>, visits long").first()
    router = Router(np.array(fitted["weights"]).reshape(sizes["dims"] + 1, -1), fitted["visits"])

    placed = rows.select("id", "vector", F.get(_routes(F.col("vector"), router, 1), 0).alias("part"))
    asked = rows.where("asks").groupBy("id").agg(F.min("vector").alias("vector"))
    asked = asked.select("id", "vector", F.explode(_routes(F.col("vector"), router, router.visits)).alias("part"))
    blocks = lambda table: {r["part"]: -(-r["count"] // BLOCK_ROWS) for r in table.groupBy("part").count().collect()}
    row_blocks, query_blocks = blocks(placed), blocks(asked)
    count = lambda held: F.get(F.array(*[F.lit(held.get(p, 1)) for p in range(router.weights.shape[1])]), F.col("part"))
    spread = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    placed = placed.withColumn("row_block", F.pmod(F.xxhash64("id", F.lit(1)), count(row_blocks)).cast("int")).withColumn("query_block", every(count(query_blocks)))
    asked = asked.withColumn("query_block", spread(count(query_blocks))).withColumn("row_block", every(count(row_blocks)))
    group = ["part", "row_block", "query_block"]
    found = (
        asked.groupBy(*group)
        .cogroup(placed.groupBy(*group))
        .applyInArrow(lambda q, r: _best(q, r, k) if q.num_rows and r.num_rows else _best(q.slice(0, 0), r.slice(0, 0), k), result)
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
