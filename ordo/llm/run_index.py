"""A run-length compressed Burrows-Wheeler index over many short texts.

The texts are those around which documents may repeat each other, so they are
alike and the transform falls into few runs. The index keeps the runs, not the
suffix array: where each run starts, its symbol, and how often the symbol came
before. With each interval of suffixes that agree in their first ``shared``
bytes it samples the smallest owner. Streaming a text backwards through the
runs gives at every position the interval of its longest match.
"""

from __future__ import annotations

import numpy as np


def _suffix_order(symbols: np.ndarray, left: np.ndarray, shared: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, each read up to its text's end and ties in order of place.

    Also returns, for the sorted suffixes, whether each differs from the one
    before in its first ``shared`` bytes or is shorter than that. Ranks by the
    first seven bytes are doubled in reach until all texts are covered; only
    suffixes that are still tied are sorted again.
    """
    n = len(symbols)
    padded = np.r_[symbols, np.zeros(8, dtype=symbols.dtype)].astype(np.uint64)
    key = np.zeros(n, dtype=np.uint64)
    for step in range(7):
        key = key << np.uint64(9) | np.where(left >= step, padded[step : step + n], 0)
    order = np.argsort(key, kind="stable")
    new = np.r_[True, key[order][1:] != key[order][:-1]]
    rank = np.empty(n, dtype=np.int64)
    depth, longest = 7, int(left.max(initial=0))
    agree = None
    while True:
        start = np.maximum.accumulate(np.where(new, np.arange(n), 0))
        rank[order] = start
        if agree is None and (2 * depth >= shared or depth > longest):
            # Equal in ``shared`` bytes: equal in the first and in the last ``depth`` of them.
            ahead = np.minimum(np.arange(n) + max(0, shared - depth), n - 1)
            agree = rank.copy(), np.where(left >= shared, rank[ahead], -1)
        if depth > longest:
            break
        tied = np.flatnonzero(~(new & np.r_[new[1:], True]))
        if not len(tied):
            depth = longest + 1
            continue
        places = order[tied]
        after = np.where(left[places] >= depth, rank[np.minimum(places + depth, n - 1)] + 1, 0)
        both = rank[places] * (n + 1) + after
        again = np.argsort(both, kind="stable")
        order[tied] = places[again]
        both = both[again]
        new[tied] = np.r_[True, both[1:] != both[:-1]]
        depth *= 2
    first, last = agree[0][order], agree[1][order]
    apart = np.r_[True, (first[1:] != first[:-1]) | (last[1:] != last[:-1])] | (left[order] < shared)
    return order, apart


class RunLengthIndex:
    """Index of ``texts`` (bytes end to end, with ``lengths``), each owned by a number in ``owners``."""

    def __init__(self, texts: np.ndarray, lengths: np.ndarray, owners: np.ndarray, shared: int):
        ends = np.cumsum(lengths + 1) - 1  # every text is followed by a border symbol, 0
        symbols = np.zeros(len(texts) + len(lengths), dtype=np.uint16)
        inside = np.ones(len(symbols), dtype=bool)
        inside[ends] = False
        symbols[inside] = texts.astype(np.uint16) + 1
        left = np.repeat(ends, lengths + 1) - np.arange(len(symbols))
        order, apart = _suffix_order(symbols, left, shared)
        before = np.where(order > 0, symbols[order - 1], 0)

        self.lengths = lengths
        self.run_start = np.flatnonzero(np.r_[True, before[1:] != before[:-1]])
        self.run_symbol = before[self.run_start]
        sizes = np.diff(np.r_[self.run_start, len(symbols)])
        by_symbol = np.argsort(self.run_symbol, kind="stable")
        # Where the suffixes that a run's symbol makes longer start: all smaller symbols, then earlier runs.
        self.run_target = np.empty(len(sizes), dtype=np.int64)
        self.run_target[by_symbol] = np.cumsum(sizes[by_symbol]) - sizes[by_symbol]
        self.interval = np.flatnonzero(apart)
        self.earliest = np.minimum.reduceat(np.repeat(owners, lengths + 1)[order], self.interval)

    def stream(self):
        """Go through all texts backwards, a byte of each at a time.

        Yields, for steps 1, 2, ..., the texts that are long enough and the
        smallest owner of any text that repeats what starts so far from the
        end (meaningful from ``shared`` steps on).
        """
        # The border symbols sort first, in the order of the texts.
        row, text = np.arange(len(self.lengths)), np.arange(len(self.lengths))
        for step in range(1, int(self.lengths.max(initial=0)) + 1):
            going = self.lengths[text] >= step
            row, text = row[going], text[going]
            run = np.searchsorted(self.run_start, row, side="right") - 1
            row = self.run_target[run] + row - self.run_start[run]
            yield text, self.earliest[np.searchsorted(self.interval, row, side="right") - 1]
