"""Identify a text's language from how well each language's word pieces can build its words.

The pieces come from a fixed public vocabulary. For every language each piece
gets a probability, and a word's probability is the sum over all ways to cut
the word into pieces, found by a forward pass over its letters. No single
segmentation has to be chosen, so the vocabulary need not suit a language.
The probabilities are fitted by expectation maximisation on the word counts of
a bounded sample per language; scoring reads every whole text.

Words are runs without white space, in lower case, without anything but
letters. Each distinct word of a block of texts is scored once.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_DOCUMENTS = 2_000
LONGEST_PIECE = 16
#: Longer words, such as text in scripts without spaces, are scored in runs of this many letters.
LONGEST_WORD = 32
#: Probability of a letter that no piece of a language explains.
UNSEEN = 1e-7
BLOCK_BYTES = 4 << 20
UNDETERMINED = "und"

#: Numbers that are no digits, such as fractions and circled ones, which ``\w`` takes for letters.
_NUMBERS = [c for c in map(chr, range(sys.maxunicode + 1)) if c.isalnum() and not c.isalpha() and not c.isdecimal()]
_NOT_LETTERS = re.compile(rf"[^\w\n]|[\d_{''.join(c for c in _NUMBERS if c <= '\uffff')}]")
# Sets that hold rare characters are searched one by one, so these have a pattern of their own.
_RARE, _RARE_NUMBERS = re.compile("[\U00010000-\U0010ffff]"), re.compile(f"[{''.join(c for c in _NUMBERS if c > '\uffff')}]")
_BASE = np.uint64(0x9E3779B97F4A7C15)


def vocabulary_pieces(model_file: str, longest: int = LONGEST_PIECE) -> list[str]:
    """Distinct lower-case letter strings among the pieces of a SentencePiece model."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = (model.id_to_piece(i).lstrip("▁").lower() for i in range(model.get_piece_size()))
    return sorted({p for p in pieces if p.isalpha() and len(p) <= longest})


def only_letters(text: str) -> str:
    """``text`` without anything but letters and line ends."""
    text = _NOT_LETTERS.sub("", text)
    return _RARE_NUMBERS.sub("", text) if _RARE.search(text) else text


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words end to end, and each word's length."""
    points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    return points, np.fromiter(map(len, words), dtype=np.int64, count=len(words))


@dataclass
class Lattice:
    """The pieces that end at each letter of a set of words, words sorted by falling length.

    ``active[t]`` words have a letter ``t``; ``ids[t][m - 1]`` names the piece
    of length ``m`` ending there, or ``missing``.
    """

    order: np.ndarray
    active: list[int]
    ids: list[list[np.ndarray]]
    missing: int


class PieceTable:
    """Finds the vocabulary's pieces in words by a rolling hash of their letters."""

    def __init__(self, pieces: list[str]):
        points, lengths = _letters(pieces)
        hashes, at = np.zeros(len(pieces), dtype=np.uint64), np.cumsum(lengths) - lengths
        for step in range(int(lengths.max(initial=0))):
            more = lengths > step
            hashes[more] = hashes[more] * _BASE + points[at[more] + step] + np.uint64(1)
        order = np.argsort(hashes)
        self.hashes, self.pieces = hashes[order], [pieces[i] for i in order]
        self.longest = int(lengths.max(initial=1))

    def lattice(self, words: list[str]) -> Lattice:
        points, lengths = _letters(words)
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = (np.cumsum(lengths) - lengths)[order], lengths[order]
        missing, active, ids = len(self.pieces), [], []
        ending: list[np.ndarray] = []
        for t in range(int(lengths[0]) if len(lengths) else 0):
            n = int(np.searchsorted(-lengths, -t, side="left"))
            letter = points[starts[:n] + t] + np.uint64(1)
            ending = [letter] + [h[:n] * _BASE + letter for h in ending[: self.longest - 1]]
            found = []
            for h in ending:
                at = np.minimum(np.searchsorted(self.hashes, h), missing - 1)
                found.append(np.where(self.hashes[at] == h, at, missing).astype(np.int32))
            active.append(n)
            ids.append(found)
        return Lattice(order, active, ids, missing)


def _weights(chances: np.ndarray) -> list[np.ndarray]:
    """Piece probabilities with a last row for strings that are no piece: one letter, or longer."""
    width = chances.shape[1]
    return [np.vstack([np.maximum(chances, UNSEEN), np.full((1, width), UNSEEN)]), np.vstack([chances, np.zeros((1, width))])]


def forward(lattice: Lattice, chances: np.ndarray) -> list[np.ndarray]:
    """Probability of each word's first ``t`` letters over all segmentations, for every ``t``."""
    one, more = _weights(chances)
    reached = [np.ones((len(lattice.order), chances.shape[1]))]
    for n, found in zip(lattice.active, lattice.ids):
        total = reached[-1][:n] * one[found[0]]
        for m, piece in enumerate(found[1:], start=2):
            total += reached[-m][:n] * more[piece]
        reached.append(total)
    return reached


def word_scores(table: PieceTable, words: list[str], chances: np.ndarray) -> np.ndarray:
    """Log probability of every word (rows) in every language (columns)."""
    out = np.empty((len(words), chances.shape[1]))
    for at in range(0, len(words), 50_000):
        lattice = table.lattice(words[at : at + 50_000])
        chance = np.ones((len(lattice.order), chances.shape[1]))
        for n, reached in zip(lattice.active, forward(lattice, chances)[1:]):
            chance[:n] = reached
        out[at + lattice.order] = np.log(chance)
    return out


def fit_pieces(table: PieceTable, words: list[str], counts: np.ndarray, rounds: int = 4) -> np.ndarray:
    """Piece probabilities of one language from its word counts, by expectation maximisation."""
    size = len(table.pieces)
    chances = np.full((size, 1), 1.0 / size)
    for _ in range(rounds):
        expected = np.zeros(size + 1)
        for at in range(0, len(words), 50_000):
            lattice = table.lattice(words[at : at + 50_000])
            ahead, weight = forward(lattice, chances), counts[at : at + 50_000][lattice.order]
            one, more = _weights(chances)
            # Backward pass: what follows letter t, over all segmentations of the rest.
            steps = len(lattice.active)
            behind = [np.zeros(len(lattice.order)) for _ in range(steps + 1)]
            ends = [*lattice.active[1:], 0] if steps else []
            for t in range(steps, 0, -1):
                n = lattice.active[t - 1]
                behind[t][ends[t - 1] : n] = 1.0
                for m, piece in enumerate(lattice.ids[t - 1], start=1):
                    chance = (one if m == 1 else more)[piece, 0]
                    behind[t - m][:n] += behind[t][:n] * chance
            whole = behind[0]
            for t in range(1, steps + 1):
                n = lattice.active[t - 1]
                share = weight[:n] * behind[t][:n] / np.maximum(whole[:n], 1e-300)
                for m, piece in enumerate(lattice.ids[t - 1], start=1):
                    used = share * ahead[t - m][:n, 0] * (one if m == 1 else more)[piece, 0]
                    expected += np.bincount(piece, weights=used, minlength=size + 1)
        chances = (expected[:size, None] + 0.01) / (expected[:size].sum() + 0.01 * size)
    return chances


def _blocks(texts: pa.Array) -> Iterator[pa.Array]:
    """``texts`` in slices of about ``BLOCK_BYTES``, and at least one text each."""
    upto = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64))
    at = 0
    while at < len(texts):
        done = upto[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(upto, done + BLOCK_BYTES, side="right")))
        yield texts.slice(at, end - at)
        at = end


def _words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words of a block, and for each word in it the text's number and the word's."""
    split = pc.utf8_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
    coded = pc.dictionary_encode(split.flatten())
    text_of = np.asarray(pc.list_parent_indices(split), dtype=np.int64)
    cleaned = only_letters("\n".join(coded.dictionary.to_pylist())).split("\n") if len(coded.dictionary) else []
    runs, first = [], np.zeros(len(cleaned) + 1, dtype=np.int64)
    if max(map(len, cleaned), default=0) <= LONGEST_WORD:
        return cleaned, text_of, np.asarray(coded.indices, dtype=np.int64)
    for i, word in enumerate(cleaned):
        runs += [word[j : j + LONGEST_WORD] for j in range(0, max(1, len(word)), LONGEST_WORD)]
        first[i + 1] = len(runs)
    codes = np.asarray(coded.indices, dtype=np.int64)
    sizes = (first[1:] - first[:-1])[codes]
    shift = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return runs, np.repeat(text_of, sizes), np.repeat(first[codes], sizes) + shift


@dataclass
class LanguageModel:
    """Piece probabilities per language; small enough to travel with each task."""

    languages: list[str]
    table: PieceTable
    chances: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        named, sure = [], []
        if not self.languages:
            named, sure = [UNDETERMINED] * len(texts), [np.zeros(len(texts))]
        for block in _blocks(texts) if self.languages else ():
            words, text_of, word_of = _words(block)
            scores = word_scores(self.table, words, self.chances)
            has_letters = np.fromiter(map(bool, words), dtype=bool, count=len(words))[word_of]
            text_of, word_of = text_of[has_letters], word_of[has_letters]
            count = np.bincount(text_of, minlength=len(block))
            total = np.stack([np.bincount(text_of, scores[word_of, k], len(block)) for k in range(len(self.languages))], axis=1)
            # Words of a text depend on each other: their evidence counts as the root of their number.
            total /= np.sqrt(np.maximum(count, 1))[:, None]
            odds = np.exp(total - total.max(axis=1, keepdims=True))
            best = odds.argmax(axis=1)
            named += [self.languages[b] if c else UNDETERMINED for b, c in zip(best, count)]
            sure.append(np.where(count > 0, 1 / odds.sum(axis=1), 0.0))
        return pa.StructArray.from_arrays(
            [pa.array(named, pa.string()), pa.array(np.concatenate(sure) if sure else [], pa.float64())], ["lang", "score"]
        )


def train(df: DataFrame, pieces: list[str], text: str = "text", lang: str = "lang", sample: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Fit one piece distribution per language on about ``sample`` distinct texts of each.

    The texts are drawn by a hash of their content, so reruns agree. Rows with
    a null text or language are left out. Memory is bounded by ``sample`` and
    the vocabulary, whatever the size of ``df``. Without a labelled text that
    has letters the model knows no language and calls every text ``und``.
    """
    labelled = df.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    held = {r["lang"]: r["count"] for r in labelled.groupBy("lang").agg(F.approx_count_distinct("text").alias("count")).collect()}
    if not held:
        return LanguageModel([], PieceTable(pieces), np.zeros((len(pieces), 0)))
    share = F.create_map(*[F.lit(x) for k, n in held.items() for x in (k, min(1.0, sample / n))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    # All copies of a text are drawn together, but it counts once.
    drawn = labelled.where(draw < share[F.col("lang")]).distinct()

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in pc.unique(batch["lang"]):
                for block in _blocks(batch["text"].filter(pc.equal(batch["lang"], name))):
                    words, _, word_of = _words(block)
                    number = np.bincount(word_of, minlength=len(words))
                    yield pa.RecordBatch.from_pydict(
                        {"lang": pa.array([name.as_py()] * len(words), pa.string()), "word": pa.array(words, pa.string()), "n": number}
                    )

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        table = PieceTable(pieces)
        chances = fit_pieces(table, rows["word"].tolist(), rows["n"].to_numpy(dtype=float))
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "chances": [chances[:, 0].tolist()]})

    counted = drawn.mapInArrow(count_words, "lang string, word string, n long").where("word != ''").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    fitted = {r["lang"]: r["chances"] for r in counted.groupBy("lang").applyInPandas(fit, "lang string, chances array<double>").collect()}
    if not fitted:
        return LanguageModel([], PieceTable(pieces), np.zeros((len(pieces), 0)))
    return LanguageModel(sorted(fitted), PieceTable(pieces), np.array([fitted[k] for k in sorted(fitted)]).T)


def identify(text: Column, model: LanguageModel) -> Column:
    """Struct ``(lang, score)`` for each text.

    ``score`` lies between 0 and 1 and tells how far the best language leads.
    A null text, or one without letters, is ``und`` with score 0.
    """
    predict = F.arrow_udf(lambda texts: model.predict(texts), "lang string, score double")
    return predict(text)
