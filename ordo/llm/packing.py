"""Cut documents into token pieces and pack them into as few sequences as possible.

Pieces are placed largest first, each where it leaves the least room. What
remains underfull is then improved by local search: a piece moves, or is
exchanged for one or two others, whenever that makes the fuller sequence
fuller still. Every such step raises the sum of squared fills, so the search
ends, and sequences run empty on the way.

Groups of pieces are packed independently. A group costs at most a part of one
sequence, so groups of some thousand pieces lose next to nothing, and no task
ever holds more than one group.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 2048
GROUP_PIECES = 8_192
BLOCK_BYTES = 4 << 20
#: Words whose ids a Python worker keeps before it starts afresh.
REMEMBERED_WORDS = 1_000_000
REMEMBERED_BYTES = 64 << 20


def token_pieces(
    df: DataFrame, identity: str, tokenizer_file: str, text: str = "text", most: int = SEQUENCE_TOKENS, end_id: int = 0
) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id``, and cut what is longer than ``most`` tokens.

    Returns per piece ``identity``, ``piece`` (from 0), ``start``, ``length``
    and ``ids_crc32``, the CRC-32 of its ids as little-endian 32-bit numbers.
    A null text is empty and gives one piece of one token. Repeated rows give
    repeated pieces.

    The tokenizer must treat runs of white space as borders, split letters from
    the punctuation that follows them, and not tell capitals from small letters.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokens(tokenizer_file)
        for batch in batches:
            texts = pc.fill_null(batch["text"], "")
            upto = np.cumsum(np.asarray(pc.binary_length(texts), dtype=np.int64))
            at = 0
            while at < len(texts):
                end = max(at + 1, int(np.searchsorted(upto, (upto[at - 1] if at else 0) + BLOCK_BYTES, side="right")))
                rows, sizes = _pieces(tokenizer, texts.slice(at, end - at), most, end_id)
                rows["identity"] = batch["identity"].take(pa.array(np.repeat(np.arange(at, end), sizes)))
                yield pa.RecordBatch.from_pydict({name: rows[name] for name in ("identity", "piece", "start", "length", "ids_crc32")})
                at = end
        # The worker lives on and may wait for other stages, which need the memory.
        pa.default_memory_pool().release_unused()

    source = df.select(F.col(identity).alias("identity"), F.col(text).alias("text"))
    kind = source.schema["identity"].dataType.simpleString()
    return source.mapInArrow(cut, f"identity {kind}, piece int, start long, length long, ids_crc32 long").withColumnRenamed("identity", identity)


class WordTokens:
    """Token ids of words, remembered from one block of texts to the next.

    Words and ids lie end to end in flat arrays: as a million Python strings
    they would take several times the memory of every worker.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.clear()

    def clear(self) -> None:
        self.words = pa.array([""])
        self.ids, self.sizes = array("I"), array("I", [0])

    def numbers(self, words: pa.Array) -> np.ndarray:
        """A number for each word, by which :attr:`sizes` and :attr:`ids` hold its tokens."""
        coded = words.dictionary_encode()
        held = coded.dictionary.cast(self.words.type)
        number = np.array(pc.fill_null(pc.index_in(held, value_set=self.words), -1), dtype=np.int64)
        unknown = number < 0
        new = held.filter(pa.array(unknown))
        for at in range(0, len(new), 16_384):
            for found in self.tokenizer.encode_batch_fast(new[at : at + 16_384].to_pylist(), add_special_tokens=False):
                ids = found.ids
                self.ids.extend(ids)
                self.sizes.append(len(ids))
        number[unknown] = len(self.words) + np.arange(len(new))
        self.words = pa.concat_arrays([self.words, new])
        return number[coded.indices.to_numpy()]


_TOKENIZERS: dict[str, WordTokens] = {}


def word_tokens(tokenizer_file: str) -> WordTokens:
    """The tokenizer of this Python worker, which serves many tasks; each worker stays on one core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if tokenizer_file not in _TOKENIZERS:
        _TOKENIZERS[tokenizer_file] = WordTokens(tokenizer_file)
    return _TOKENIZERS[tokenizer_file]


def _parts(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Each word and the punctuation behind it, where the two are tokenized apart in any case."""
    heads = pc.utf8_rtrim(words, ".,;:!?")
    heads = pc.if_else(pc.utf8_is_alnum(pc.utf8_slice_codeunits(heads, -1)), heads, words)
    # Punctuation is cut off by its length, as all of it takes one byte.
    behind = np.asarray(pc.subtract(pc.binary_length(words), pc.binary_length(heads)))
    order, lengths = np.argsort(behind, kind="stable"), np.unique(behind, return_counts=True)
    groups, at = [], 0
    for length, count in zip(*(x.tolist() for x in lengths)):
        group = words.take(pa.array(order[at : at + count]))
        groups.append(pc.utf8_slice_codeunits(group, -length) if length else pa.array([""] * count, words.type))
        at += count
    tails = pa.concat_arrays(groups).take(pa.array(np.argsort(order))) if groups else words
    # Marks such as <|end|> have a meaning of their own, but only as they are written.
    plain = pc.and_not(pc.string_is_ascii(heads), pc.match_substring(heads, "<|"))
    return pc.if_else(plain, pc.ascii_lower(heads), heads), tails


def _joined(flat: np.ndarray, sizes: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The chosen items end to end, where ``flat`` holds all items of the given sizes end to end."""
    length = sizes[chosen]
    upto = np.cumsum(length)
    begins = (np.cumsum(sizes) - sizes)[chosen]
    return flat[np.repeat(begins - upto + length, length) + np.arange(length.sum())]


def _pieces(tokenizer: WordTokens, texts: pa.Array, most: int, end_id: int) -> tuple[dict, np.ndarray]:
    """Piece columns of a block of texts, and the number of pieces of each text."""
    if len(tokenizer.words) > REMEMBERED_WORDS or tokenizer.words.nbytes > REMEMBERED_BYTES:
        tokenizer.clear()
    split = pc.ascii_split_whitespace(texts)
    coded = pc.dictionary_encode(split.flatten())
    parts = tokenizer.numbers(pa.concat_arrays(_parts(coded.dictionary))).reshape(2, -1).T
    known = np.frombuffer(tokenizer.sizes, dtype=np.uint32).astype(np.int64)
    flat = _joined(np.frombuffer(tokenizer.ids, dtype=np.uint32), known, parts.ravel())
    # One more "word" holds the closing id, which follows each text's words.
    flat = np.r_[flat, end_id].astype("<u4")
    size = np.r_[known[parts].sum(axis=1), 1]
    words = np.diff(np.asarray(split.offsets, dtype=np.int64))
    word_of = np.insert(np.asarray(coded.indices, dtype=np.int64), np.cumsum(words), len(size) - 1)
    ids, upto = _joined(flat, size, word_of), np.cumsum(size[word_of])
    ends = upto[np.cumsum(words + 1) - 1]
    starts = np.r_[0, ends[:-1]]
    pieces = -(-(ends - starts) // most)
    piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = piece * most
    began = np.repeat(starts, pieces) + start
    ended = np.minimum(began + most, np.repeat(ends, pieces))
    crc = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(began.tolist(), ended.tolist())]
    return {"piece": piece.astype(np.int32), "start": start, "length": ended - began, "ids_crc32": np.array(crc, dtype=np.int64)}, pieces


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Place items largest first, each into the bin it fits most tightly; returns the items per bin."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has room r
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(bins)
            bins.append([])
        bins[chosen].append(item)
        if room > length:
            with_room[room - length].append(chosen)
            rooms |= 1 << (room - length)
    return bins


def improve(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Local search between underfull bins until no step raises the sum of squared fills, or no bin can be saved.

    A step gives a fuller bin a piece of another one, for nothing or in
    exchange for one or two smaller pieces, if the piece fits. Bins that run
    empty are dropped.
    """
    size = lengths.tolist()
    fill = [sum(size[i] for i in b) for b in bins]
    needed = -(-sum(fill) // capacity)
    holders: dict[int, set[int]] = defaultdict(set)  # length -> underfull bins that hold such a piece
    present = 0
    for number, held in enumerate(bins):
        if fill[number] < capacity:
            for i in held:
                holders[size[i]].add(number)
                present |= 1 << size[i]
    left = len(bins)

    def give(a: int, out: tuple[int, ...]) -> bool:
        """Fill bin ``a`` with the largest piece that fits once ``out`` has left it."""
        nonlocal left, present
        freed = sum(size[i] for i in out)
        fitting = present & ((1 << (capacity - fill[a] + freed + 1)) - 1) & ~((1 << (freed + 1)) - 1)
        while fitting:
            length = fitting.bit_length() - 1
            fitting ^= 1 << length
            gain = length - freed
            givers = [b for b in holders[length] if b != a and fill[b] < fill[a] + gain]
            if not holders[length]:
                present &= ~(1 << length)
            if not givers:
                continue
            b = min(givers, key=lambda n: (fill[n], n))
            moved = next(i for i in bins[b] if size[i] == length)
            bins[b].remove(moved)
            bins[a].append(moved)
            for i in out:
                bins[a].remove(i)
                bins[b].append(i)
            fill[a] += gain
            fill[b] -= gain
            left -= not bins[b]
            for n in (a, b):
                for i in {*bins[n], moved, *out}:
                    held = fill[n] < capacity and any(size[k] == size[i] for k in bins[n])
                    (holders[size[i]].add if held else holders[size[i]].discard)(n)
                    present |= held << size[i]
            return True
        return False

    changed = True
    while changed and left > needed:
        changed = False
        for a in sorted(range(len(bins)), key=lambda n: -fill[n]):
            while bins[a] and fill[a] < capacity and left > needed:
                held = sorted(bins[a], key=lambda i: size[i])
                exchanges = [(), *((i,) for i in held), *((i, k) for n, i in enumerate(held) for k in held[n + 1 :])]
                if not any(give(a, out) for out in exchanges):
                    break
                changed = True
    return [b for b in bins if b]


def pack(pieces: DataFrame, length: str = "length", capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: where each piece lies in a sequence of at most ``capacity``.

    Lengths run from 1 to ``capacity``. Pieces of full length have a sequence
    of their own and are not compared with others. Offsets within a sequence
    start at 0 and leave no gap. An empty table gives an empty result.
    ``pieces`` is read twice and should be a written table.
    """
    groups = max(1, -(-pieces.where(F.col(length) < capacity).count() // group_pieces))
    # Full pieces are spread like the rest; each fills the first bin it gets.
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    dealt = pieces.select(*columns).withColumn("_group", F.pmod(F.xxhash64(*columns), F.lit(groups)).cast("long"))

    def place(rows: pa.Table) -> pa.Table:
        rows = rows.take(pc.sort_indices(rows, sort_keys=[(c, "ascending") for c in columns]))
        lengths = np.asarray(rows[length])
        bins = improve(best_fit(lengths, capacity), lengths, capacity)
        order = np.array([i for b in bins for i in b], dtype=np.int64)
        sizes = np.array([len(b) for b in bins])
        before = np.cumsum(lengths[order]) - lengths[order]
        offset = before - np.repeat(before[np.cumsum(sizes) - sizes], sizes)
        sequence = np.repeat(np.arange(len(bins)), sizes) * groups + rows["_group"][0].as_py()
        out = rows.take(pa.array(order)).select(columns)
        return out.append_column("offset", pa.array(offset)).append_column("sequence_id", pa.array(sequence))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.select(*columns).schema)
    return dealt.groupBy("_group").applyInArrow(place, f"{schema}, offset long, sequence_id long")
