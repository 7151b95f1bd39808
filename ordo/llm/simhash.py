"""Near-duplicate texts by SimHash fingerprints, searched through a Gray-order index.

A fingerprint has a bit set if the hashes of more than half of a text's
shingles have it. Texts whose fingerprints differ in few bits are linked.

Fingerprints are first brought together by the bits they must share: of
``blocks`` equal parts of a fingerprint, ``most`` differing bits leave at least
``blocks - most`` parts untouched, so every link shows in some choice of parts.
Within such a group the fingerprints are sorted by their rank in the Gray
code, where neighbours differ in few bits, and runs of them form a tree. A node
keeps the bit pattern that all its fingerprints share and a mask of the bits
that vary. Comparing two nodes gives the least and the greatest number of
differing bits for all fingerprints below: whole groups are ruled out, or
linked at once, without visiting their members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordo.llm.common import broadcast_if_small, settled
from ordo.llm.graph import components

SHINGLE_WORDS = 4
MOST_BITS = 4
FANOUT = 8
#: Fingerprints of one group that a task compares at once; larger groups are split over tasks.
GROUP_ROWS = 200_000
#: Node pairs examined at a time.
FRONTIER = 1 << 18


def text_fingerprint(text: str | None, words: int = SHINGLE_WORDS, seed: int = 42) -> int:
    """SimHash of the text's word shingles, as a signed 64-bit integer; 0 without words."""
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = list(accumulate(len(w) + 1 for w in found))
    starts = [0, *ends[: max(0, len(found) - words)]]
    hashes = [xxhash.xxh64_intdigest(joined[s : e - 1], seed) for s, e in zip(starts, ends[min(words, len(found)) - 1 :])]
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 4096):
        part = np.array(hashes[at : at + 4096], dtype=">u8")
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def fingerprint(text: Column, words: int = SHINGLE_WORDS, seed: int = 42) -> Column:
    """:func:`text_fingerprint` for a column; never null."""

    def each(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t.as_py(), words, seed) for t in texts], pa.int64())

    return F.arrow_udf(each, "long")(text)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit word in the reflected Gray code."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _tree(codes: np.ndarray, group: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Levels of (shared pattern, varying bits, first child) over sorted fingerprints.

    A node has up to ``FANOUT`` children and never spans two groups; the last
    level has one node per group.
    """
    pattern, varying = codes, np.zeros_like(codes)
    levels = [(pattern, varying, np.arange(len(codes) + 1))]
    while len(group) > 1 and (group[1:] == group[:-1]).any():
        new = np.r_[True, group[1:] != group[:-1]]
        place = np.arange(len(group)) - np.maximum.accumulate(np.where(new, np.arange(len(group)), 0))
        first = np.flatnonzero(place % FANOUT == 0)
        sizes = np.diff(np.r_[first, len(group)])
        spread = varying | (pattern ^ np.repeat(pattern[first], sizes))
        pattern, varying, group = pattern[first], np.bitwise_or.reduceat(spread, first), group[first]
        levels.append((pattern, varying, np.r_[first, len(spread)]))
    return levels


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of ``a`` and ``b`` in ``root``, which names each set's smallest member."""
    while len(a):
        a, b = root[a], root[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while True:
            further = root[root]
            if (further == root).all():
                break
            root[:] = further


def linked_sets(codes: np.ndarray, group: np.ndarray, most: int = MOST_BITS) -> np.ndarray:
    """For each fingerprint, the first one of its group that links of ``most`` bits lead to.

    ``codes`` are sorted by ``group`` and then Gray rank. Links are followed
    within a group only.
    """
    root = np.arange(len(codes))
    if not len(codes):
        return root
    levels = _tree(codes, group)
    firsts = [np.arange(len(codes))]
    for _, _, start in levels[1:]:
        firsts.append(firsts[-1][start[:-1]])
    top = np.arange(len(levels[-1][0]))
    stack = [(len(levels) - 1, top[at : at + FRONTIER], top[at : at + FRONTIER]) for at in range(0, len(top), FRONTIER)]
    while stack:
        depth, a, b = stack.pop()
        pattern, varying, start = levels[depth]
        either, apart = varying[a] | varying[b], pattern[a] ^ pattern[b]
        near = np.bitwise_count(apart & ~either) <= most
        a, b, close = a[near], b[near], (np.bitwise_count(apart | either) <= most)[near]
        first = firsts[depth]
        _join(root, first[a[close]], first[b[close]])
        if depth == 0:
            continue
        # Inside one node all members are close to its first one.
        same = a[close & (a == b)]
        ends = np.r_[first, len(codes)]
        sizes = ends[same + 1] - ends[same]
        member = np.repeat(ends[same], sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        _join(root, np.repeat(ends[same], sizes), member)
        a, b = a[~close], b[~close]
        for at in range(0, len(a), FRONTIER // 16):
            x, y = a[at : at + FRONTIER // 16], b[at : at + FRONTIER // 16]
            i, j = (g.ravel() for g in np.meshgrid(np.arange(FANOUT), np.arange(FANOUT), indexing="ij"))
            left, right = start[x][:, None] + i, start[y][:, None] + j
            held = (left < start[x + 1][:, None]) & (right < start[y + 1][:, None]) & ((x != y)[:, None] | (left <= right))
            stack.append((depth - 1, left[held], right[held]))
    return root


def _blocks(count: int, most: int) -> int:
    """Parts to cut fingerprints into, so that unrelated ones rarely meet at this table size."""
    for blocks in range(most + 2, 2 * most + 5):
        if count >> (64 * (blocks - most) // blocks) < 16:
            return blocks
    return 2 * most + 4


def fingerprint_links(codes: DataFrame, most: int = MOST_BITS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints at ``most`` or fewer differing bits.

    ``codes`` has one column ``code`` of distinct longs. The links connect the
    same fingerprints as all pairs within ``most`` bits would, but each group
    gives at most one link per fingerprint. A group of more than ``group_rows``
    is dealt over several tasks that together see every pair.
    """
    parts = _blocks(codes.count(), most)
    edges = [64 * i // parts for i in range(parts + 1)]
    masks = [sum(((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in kept) for kept in combinations(range(parts), parts - most)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("code").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)])
    keyed = codes.select("code", F.explode(keys).alias("key")).select("code", "key.choice", "key.bits")
    large = keyed.groupBy("choice", "bits").count().where(F.col("count") > group_rows)
    large = large.select("choice", "bits", F.ceil(2 * F.col("count") / group_rows).cast("int").alias("tasks")).transform(settled)
    own = F.pmod(F.xxhash64("code"), F.col("tasks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.coalesce(F.col("tasks"), F.lit(1)) - 1))
    dealt = (
        keyed.join(broadcast_if_small(large), ["choice", "bits"], "left")
        .select("code", "choice", "bits", F.coalesce(own, F.lit(0)).alias("own"), other.alias("other"))
        .select("code", "choice", "bits", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )
    group = ["choice", "bits", "low", "high"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def links(code: np.ndarray, number: np.ndarray) -> pa.RecordBatch:
            order = np.lexsort((gray_rank(code), number))
            code, number = code[order], number[order]
            root = linked_sets(code, number, most)
            other = root != np.arange(len(root))
            return pa.RecordBatch.from_pydict({"a": code[other].view(np.int64), "b": code[root[other]].view(np.int64)})

        last, number_of_last = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = [np.asarray(batch[c]) for c in group]
            new = np.zeros(batch.num_rows, dtype=bool)
            for c in columns:
                new[1:] |= c[1:] != c[:-1]
            new[0] = last is not None and tuple(c[0] for c in columns) != last
            number = number_of_last + np.cumsum(new)
            held.append((np.asarray(batch["code"]).view(np.uint64), number))
            last, number_of_last = tuple(c[-1] for c in columns), int(number[-1])
            # The batch's last group may go on in the next batch.
            code, number = (np.concatenate(x) for x in zip(*held))
            whole = number < number_of_last
            if whole.any():
                yield links(code[whole], number[whole])
                held = [(code[~whole], number[~whole])]
        if held:
            yield links(*(np.concatenate(x) for x in zip(*held)))

    return dealt.repartition(*group).sortWithinPartitions(*group).select("code", *group).mapInArrow(link, "a long, b long")


def near_duplicates(df: DataFrame, identity: str, text: str = "text", words: int = SHINGLE_WORDS, most: int = MOST_BITS) -> DataFrame:
    """One row per row of ``df``: ``identity``, ``code`` (its fingerprint) and ``component``.

    Rows whose fingerprints differ in ``most`` or fewer bits belong together,
    also through others; ``component`` is the smallest ``identity`` of them.
    Texts without words have fingerprint 0 and are linked like others. A null
    ``identity`` keeps its row but never names a component, unless the whole
    component has no other. An empty table gives an empty result.
    """
    coded = df.select(F.col(identity).alias("identity"), fingerprint(F.col(text), words).alias("code")).transform(settled)
    distinct = coded.groupBy("code").agg(F.min("identity").alias("least")).transform(settled)
    roots = components(fingerprint_links(distinct.select("code"), most))
    placed = distinct.join(roots, F.col("code") == F.col("node"), "left").select("code", "least", F.coalesce("root", "code").alias("root"))
    named = placed.groupBy("root").agg(F.min("least").alias("component"))
    by_code = placed.join(named, "root").select(F.col("code").alias("found"), "component")
    return coded.join(by_code, F.col("code") == F.col("found")).select(F.col("identity").alias(identity), "code", "component")
