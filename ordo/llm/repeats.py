"""Remove every passage that an earlier document already has.

A byte goes if it lies in some string of ``shared`` bytes that also starts in
a document with a smaller id. Documents are never compared in pairs:

1. Of the 20-byte strings in a window of ``shared`` bytes, the one with the
   smallest hash is the window's anchor. Equal windows have equal anchors, so
   only documents that meet at an anchor can share a window. Neighbouring
   windows with one anchor form a segment.
2. Where all segments at an anchor are equal, the earliest document keeps the
   segment and the others lose it.
3. Where they differ, each distinct segment is sent once to a run-length index
   (:mod:`ordo.llm.run_index`), which finds the parts that earlier segments
   hold as well.
4. An anchor in a frequent line may have more segments than an index can hold.
   These are cut into their windows, which are dealt out by their own hashes, so
   equal ones still meet.

Documents are dealt by a hash into buckets of bounded size. From a bucket each
segment or window goes out once, or twice, however many of its documents hold it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordo.llm.run_index import RunLengthIndex

SHARED_BYTES = 50
ANCHOR_BYTES = 20
BUCKET_BYTES = 8 << 20
#: Bytes of segments indexed at a time; an index of this size is sorted within the cache.
INDEX_BYTES = 1 << 17
#: Bytes of segments at one anchor that still go into one index.
ANCHOR_INDEX_BYTES = 2 << 20
#: Windows hashed at a time; their sums stay in a core's cache.
CHUNK = 1 << 16
PLACE_BITS = np.uint64(21)
LAST = 2**63 - 1

_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(7).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(count, base % 2**64, dtype=np.uint64)])


#: Bases of the two hashes that name a window.
_WINDOW_BASES = np.array([[0xD6E8FEB86659FD93], [0xC2B2AE3D27D4EB4F]], dtype=np.uint64)

_UP = _powers(_BASE, CHUNK + 512)
_DOWN = _powers(pow(_BASE, -1, 2**64), CHUNK + 512)


def segments(data: np.ndarray, ends: np.ndarray, shared: int = SHARED_BYTES, anchor: int = ANCHOR_BYTES) -> tuple[np.ndarray, ...]:
    """Segments of texts that lie end to end: first and last window, anchor hash, hash of all bytes.

    Windows that reach over the end of a text are left out.
    """
    found = []
    width = shared - anchor + 1
    for at in range(0, len(data) - shared + 1, CHUNK):
        part = data[at : at + CHUNK + shared - 1]
        # Sums of byte codes times falling powers; a difference times a rising power is a string's hash.
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_BYTES[part] * _DOWN[: len(part)], out=sums[1:])
        code = (sums[anchor:] - sums[:-anchor]) * _UP[: len(part) - anchor + 1]
        code ^= code >> np.uint64(32)
        code *= np.uint64(0xD6E8FEB86659FD93)
        code ^= code >> np.uint64(32)
        least = (code >> PLACE_BITS << PLACE_BITS) | np.arange(len(code), dtype=np.uint64)
        step = 1
        while 2 * step <= width:
            least = np.minimum(least[:-step], least[step:])
            step *= 2
        if width > step:
            least = np.minimum(least[: len(least) - (width - step)], least[width - step :])
        place = (least & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
        inside = np.ones(len(place) + 1, dtype=np.int32)
        borders = ends[(ends > at) & (ends < at + len(part))] - at
        cut = np.zeros(len(place) + 1, dtype=np.int32)
        np.add.at(cut, np.maximum(borders - shared + 1, 0), 1)
        np.add.at(cut, np.minimum(borders, len(place)), -1)
        inside = np.flatnonzero(np.cumsum(cut[:-1]) == 0)
        if not len(inside):
            continue
        place = place[inside]
        first = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (np.diff(inside) > 1)])
        start, last = inside[first], inside[np.r_[first[1:], len(inside)] - 1]
        found.append((start + at, last + at, code[place[first]].view(np.int64), ((sums[last + shared] - sums[start]) * _UP[start]).view(np.int64)))
    if not found:
        return tuple(np.array([], dtype=np.int64) for _ in range(4))
    return tuple(np.concatenate(c) for c in zip(*found))


class _Bucket:
    """The texts of a bucket and their segments."""

    def __init__(self, docs: pa.Table, shared: int):
        # A shuffle may bring the rows in any order, but each reading must find the same segments.
        docs = docs.take(pc.sort_indices(docs, sort_keys=[("order", "ascending"), ("text", "ascending")]))
        self.shared = shared
        self.order = np.asarray(docs["order"])
        texts = docs["text"].combine_chunks().cast(pa.binary())
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1]
        self.data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
        self.ends = offsets[1:].astype(np.int64) - offsets[0]
        self.start, self.last, anchor, code = segments(self.data, self.ends, shared)
        self.doc = self.order[np.searchsorted(self.ends, self.start, side="right")] if len(self.start) else self.start
        self.key, self.rest = _name(anchor, code)
        # Equal segments in a row, the smallest document first.
        self.sorted = np.lexsort((self.rest, self.key))
        key, rest = self.key[self.sorted], self.rest[self.sorted]
        self.first = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (rest[1:] != rest[:-1])]) if len(key) else self.sorted
        self.group = np.empty(len(key), dtype=np.int64)
        self.group[self.sorted] = np.repeat(np.arange(len(self.first)), np.diff(np.r_[self.first, len(key)]))
        self.distinct = self.sorted[self.first]

    def find(self, key: np.ndarray, rest: np.ndarray) -> np.ndarray:
        """The groups of given segments, all of which the bucket holds."""
        keys, rests = self.key[self.distinct], self.rest[self.distinct]
        low = np.searchsorted(keys, key)
        # Keys alone are nearly always unique: step on where one isn't.
        while (behind := rests[low] != rest).any():
            low[behind] += 1
        return low

    def windows(self, anchors: np.ndarray) -> tuple[np.ndarray, ...]:
        """All windows at ``anchors``: start, document, name in twelve bytes (a long and an int) and anchor."""
        anchor = _short(self.key)
        at = np.flatnonzero(np.isin(anchor, anchors))
        count = self.last[at] - self.start[at] + 1
        start = np.repeat(self.start[at] - np.cumsum(count) + count, count) + np.arange(count.sum())
        code = np.zeros((2, len(start)), dtype=np.uint64)
        for step in range(self.shared):
            code = code * _WINDOW_BASES + _BYTES[self.data[start + step]]
        return start, np.repeat(self.doc[at], count), code[0].view(np.int64), (code[1] >> np.uint64(32)).astype(np.uint32).view(np.int32), np.repeat(anchor[at], count)


def _short(key: np.ndarray) -> np.ndarray:
    """32 bits of the anchor's hash in a segment's name. Anchors that agree in them are only looked at together."""
    return (key >> 16).astype(np.int32)


def _name(anchor: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A segment's name in twelve bytes: 48 bits of its anchor's hash, then 48 bits of its own."""
    anchor, code = anchor.view(np.uint64), code.view(np.uint64)
    key = (anchor >> np.uint64(16) << np.uint64(16)) | code >> np.uint64(48)
    return key.view(np.int64), (code >> np.uint64(16)).astype(np.uint32).view(np.int32)


def _shared_parts(table: pa.Table, shared: int) -> pa.RecordBatch:
    """Spans of each segment in ``table`` that a segment of a smaller document repeats."""
    texts, doc = table["text"].combine_chunks(), np.asarray(table["doc"])
    lengths = np.asarray(pc.binary_length(texts), dtype=np.int64)
    index = RunLengthIndex(np.frombuffer(b"".join(texts.to_pylist()), dtype=np.uint8), lengths, doc, shared)
    found = [(text[early < doc[text]], step) for step, (text, early) in enumerate(index.stream(), 1) if step >= shared]
    text = np.concatenate([t for t, _ in found]) if found else np.array([], dtype=np.int64)
    low = lengths[text] - np.repeat([s for _, s in found], [len(t) for t, _ in found]).astype(np.int64)
    by = np.lexsort((low, text))
    text, low = text[by], low[by]
    # Windows in a row become one span.
    first = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (low[1:] != low[:-1] + 1)]) if len(text) else text
    high = low[np.r_[first[1:], len(text)] - 1] + shared if len(text) else low
    rows = table.take(pa.array(text[first]))
    columns = {c: np.asarray(rows[c]) for c in ("key", "rest", "doc")} | {"earliest": np.asarray(rows["doc"])}
    return pa.RecordBatch.from_pydict(columns | {"low": low[first].astype(np.int32), "high": high.astype(np.int32)})


def _shared_windows(table: pa.Table) -> pa.RecordBatch:
    """The windows in ``table`` that an earlier document has, with the earliest one; ``low`` is the anchor and ``high`` -1."""
    key, rest, doc = (np.asarray(table[c]) for c in ("key", "rest", "doc"))
    anchor = np.frombuffer(b"".join(table["text"].to_pylist()), dtype=np.int32)
    by = np.lexsort((doc, rest, key))
    key, rest, doc, anchor = key[by], rest[by], doc[by], anchor[by]
    new = np.r_[True, (key[1:] != key[:-1]) | (rest[1:] != rest[:-1])]
    earliest = doc[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
    late = earliest < doc
    columns = {"key": key, "rest": rest, "doc": doc, "earliest": earliest, "low": anchor, "high": np.full(len(key), -1, dtype=np.int32)}
    return pa.RecordBatch.from_pydict({c: v[late] for c, v in columns.items()})


def remove_repeats(df: DataFrame, identity: str, text: str = "text", shared: int = SHARED_BYTES, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Per row of ``df``: ``identity``, ``n_bytes``, ``removed`` (spans of bytes) and ``kept`` (the other bytes).

    Texts are UTF-8; a cut may split a character, so ``kept`` is binary. Spans
    are maximal, in order, with exclusive ends. Strings are compared as the
    input has them, not as other removals leave them. Rows with one id don't
    rob each other, nor does a document rob itself. A null id counts as larger
    than all others. Null, empty and short texts stay whole.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    total = df.agg(F.sum(F.octet_length(value))).first()[0] or 0
    buckets = total // bucket_bytes + 1
    order = F.coalesce(F.col(identity).cast("long"), F.lit(LAST))
    bucket = lambda doc: F.pmod(F.xxhash64(doc), F.lit(buckets))
    docs = df.select(bucket(order).alias("bucket"), order.alias("order"), value.alias("text"))

    def offer(table: pa.Table) -> pa.Table:
        held = _Bucket(table, shared)
        one = np.sort(held.distinct)  # by document, which packs better
        return pa.table({"key": held.key[one], "rest": held.rest[one], "doc": held.doc[one]})

    def meet(batches):
        """What buckets must know of others: earlier holders of a segment, and which segments to show."""
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        key, rest, doc = (np.concatenate([np.asarray(b[c]) for b in held]) for c in ("key", "rest", "doc"))
        by = np.lexsort((doc, rest, key))
        key, rest, doc = key[by], rest[by], doc[by]
        new_anchor = np.r_[True, key[1:] >> 16 != key[:-1] >> 16]
        new = np.r_[True, (key[1:] != key[:-1]) | (rest[1:] != rest[:-1])]
        at, group = np.flatnonzero(new_anchor), np.cumsum(new_anchor) - 1
        earliest = doc[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        mixed = (np.add.reduceat(new, at) > 1) & (np.minimum.reduceat(doc, at) < np.maximum.reduceat(doc, at))
        # No segment is longer than all windows around one anchor.
        large = np.add.reduceat(new, at, dtype=np.int64) * (2 * shared - ANCHOR_BYTES) > ANCHOR_INDEX_BYTES
        told = np.flatnonzero((earliest < doc) | (new & mixed[group]))
        for i in range(0, len(told), 100_000):
            rows = told[i : i + 100_000]
            none = np.zeros(len(rows), dtype=np.int32)
            # What is to be shown in windows has a 1 in ``low``.
            columns = {"key": key[rows], "rest": rest[rows], "doc": doc[rows], "earliest": earliest[rows], "low": large[group[rows]].astype(np.int32), "high": none}
            yield pa.RecordBatch.from_pydict(columns)

    answer = "key long, rest int, doc long, earliest long, low int, high int"
    anchor = F.shiftright("key", 16)
    answers = docs.groupBy("bucket").applyInArrow(offer, "key long, rest int, doc long").repartition(anchor).mapInArrow(meet, answer)

    def show(table: pa.Table, told: pa.Table) -> pa.Table:
        """The segments that must be compared byte by byte, each from the first document that has it.

        Of a large anchor, the windows: each from the first and the last of the
        bucket's documents that have it, with the anchor in place of the text.
        """
        if not table.num_rows or not told.num_rows:
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int32(), pa.int64(), pa.binary())], names=["key", "rest", "doc", "text"])
        held = _Bucket(table, shared)
        large = np.asarray(told["low"]) > 0
        one = held.distinct[held.find(np.asarray(told["key"])[~large], np.asarray(told["rest"])[~large])]
        texts = [held.data[a : b + shared].tobytes() for a, b in zip(held.start[one], held.last[one])]
        segment = pa.table({"key": held.key[one], "rest": held.rest[one], "doc": held.doc[one], "text": pa.array(texts, pa.binary())})
        if not large.any():
            return segment
        _, doc, key, rest, anchor = held.windows(_short(np.asarray(told["key"])[large]))
        by = np.lexsort((doc, rest, key))
        doc, key, rest, anchor = doc[by], key[by], rest[by], anchor[by]
        new = np.r_[True, (key[1:] != key[:-1]) | (rest[1:] != rest[:-1]), True]
        ends = np.flatnonzero(new[:-1] | (new[1:] & (doc != doc[np.maximum.accumulate(np.where(new[:-1], np.arange(len(doc)), 0))])))
        names = pa.array([a.tobytes() for a in anchor[ends]], pa.binary())
        return pa.concat_tables([segment, pa.table({"key": key[ends], "rest": rest[ends], "doc": doc[ends], "text": names})])

    def compare(batches):
        """Parts of segments that also lie in a segment of an earlier document."""
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        window = pc.less(pc.binary_length(table["text"]), shared)
        if pc.any(window).as_py():
            yield _shared_windows(table.filter(window))
            table = table.filter(pc.invert(window))
        table = table.sort_by("key")
        anchors = np.asarray(table["key"]) >> 16
        upto = np.cumsum(np.asarray(pc.binary_length(table["text"]), dtype=np.int64))
        at = 0
        while at < len(anchors):
            end = int(np.searchsorted(upto, (upto[at - 1] if at else 0) + INDEX_BYTES))
            end = int(np.searchsorted(anchors, anchors[min(end, len(anchors) - 1)], side="right"))
            yield _shared_parts(table.slice(at, end - at), shared)
            at = end

    asked = answers.where("earliest = doc").withColumn("bucket", bucket(F.col("doc")))
    shown = docs.groupBy("bucket").cogroup(asked.groupBy("bucket")).applyInArrow(show, "key long, rest int, doc long, text binary")
    meeting = F.when(F.octet_length("text") < shared, F.col("key")).otherwise(anchor)
    parts = shown.repartition(meeting).mapInArrow(compare, answer)

    def cut(table: pa.Table, told: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table([pa.array([], t) for t in kept_types], names=kept_names)
        held = _Bucket(table, shared)
        change = np.zeros(len(held.data) + 1, dtype=np.int32)
        window = np.asarray(told["high"]) < 0 if told.num_rows else np.array([], dtype=bool)
        if window.any():
            key, rest, first, anchors = (np.asarray(told[c])[window] for c in ("key", "rest", "earliest", "low"))
            by = np.argsort(key)
            start, doc, own_key, own_rest, _ = held.windows(anchors)
            found = by[np.minimum(np.searchsorted(key[by], own_key), len(by) - 1)]
            late = start[(key[found] == own_key) & (rest[found] == own_rest) & (first[found] < doc)]
            np.add.at(change, late, 1)
            np.add.at(change, late + shared, -1)
            told = told.filter(pa.array(~window))
        earliest = held.doc[held.distinct]
        group = held.find(np.asarray(told["key"]), np.asarray(told["rest"])) if told.num_rows else np.array([], dtype=np.int64)
        part = np.asarray(told["high"]) > 0 if told.num_rows else group.astype(bool)
        earliest[group[~part]] = np.asarray(told["earliest"])[~part]
        lost = earliest[held.group] < held.doc if len(held.doc) else held.doc.astype(bool)
        np.add.at(change, held.start[lost], 1)
        np.add.at(change, held.last[lost] + shared, -1)
        # Parts belong to every place where the segment's first document holds it.
        sizes = np.diff(np.r_[held.first, len(held.sorted)])[group[part]]
        member = np.repeat(held.first[group[part]], sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        place, low, high, owner = held.sorted[member], *(np.repeat(np.asarray(told[c])[part], sizes) for c in ("low", "high", "earliest"))
        own = held.doc[place] == owner
        np.add.at(change, held.start[place[own]] + low[own], 1)
        np.add.at(change, held.start[place[own]] + high[own], -1)
        gone = np.cumsum(change[:-1], dtype=np.int32) > 0
        rows, begin = [], 0
        for order_, end in zip(held.order.tolist(), held.ends.tolist()):
            mask, body = gone[begin:end], held.data[begin:end]
            edges = np.flatnonzero(np.diff(np.r_[False, mask, False]))
            spans = [{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()]
            rows.append((None if order_ == LAST else order_, end - begin, spans, body[~mask].tobytes()))
            begin = end
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), kept_types)], names=kept_names)

    kept_names = ["id", "n_bytes", "removed", "kept"]
    kept_types = [pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.binary()]
    told = answers.where("earliest < doc").union(parts).withColumn("bucket", bucket(F.col("doc")))
    result = docs.groupBy("bucket").cogroup(told.groupBy("bucket")).applyInArrow(cut, "id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")
    return result.withColumnRenamed("id", identity)
