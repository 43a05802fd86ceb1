"""Suffix sorting by induction, with queues that move to disk.

Suffixes that are larger than their successor, and those that are smaller, take
their order from suffixes sorted before: scanning the sorted ones, each puts the
suffix one place to its left into the queue of that suffix's first byte. As the
scan goes in order, every queue fills in order. Whole queues are handled as arrays.
"""

import tempfile
from collections.abc import Iterator

import numpy as np

from sonicat.llm.textbytes import RangeHashes, mix64


class Queues:
    """Arrays of positions queued by first symbol; beyond ``most`` positions they wait in a temporary file."""

    def __init__(self, symbols: int, most: int):
        self.parts: list[list] = [[] for _ in range(symbols)]
        self.most, self.held, self.file = most, 0, None

    def put(self, positions: np.ndarray, symbols: np.ndarray) -> None:
        if len(positions) == 0:
            return
        order = np.argsort(symbols, kind="stable")
        edges = np.flatnonzero(np.diff(symbols[order], prepend=-1)).tolist()
        for a, b in zip(edges, [*edges[1:], len(order)], strict=True):
            self.parts[int(symbols[order[a]])].append(positions[order[a:b]])
        self.held += len(positions)
        if self.held > self.most:
            self._spill()

    def _spill(self) -> None:
        self.file = self.file or tempfile.TemporaryFile()
        self.file.seek(0, 2)
        for parts in self.parts:
            for k, part in enumerate(parts):
                if isinstance(part, np.ndarray):
                    parts[k] = self.file.tell(), len(part)
                    self.file.write(part.tobytes())
        self.held = 0

    def take(self, symbol: int) -> np.ndarray:
        """The symbol's queue, which is then empty."""
        found = []
        for part in self.parts[symbol]:
            if isinstance(part, tuple):
                self.file.seek(part[0])
                part = np.frombuffer(self.file.read(8 * part[1]), dtype=np.int64)
            else:
                self.held -= len(part)
            found.append(part)
        self.parts[symbol] = []
        return np.concatenate(found) if found else np.zeros(0, dtype=np.int64)

    def close(self) -> None:
        if self.file:
            self.file.close()


def _rising(text: np.ndarray) -> np.ndarray:
    """Which suffixes are smaller than their successor; the last one is."""
    step = np.sign(np.diff(text.astype(np.int16), append=text[-1] + 1)).astype(np.int8)
    differs = np.where(step != 0, np.arange(len(text)), len(text))
    return step[np.minimum.accumulate(differs[::-1])[::-1]] > 0


def _induce(text: np.ndarray, rising: np.ndarray, seeds: np.ndarray, symbols: int, most: int) -> Iterator[np.ndarray]:
    """Suffixes in descending order of first symbol, ascending within it, from the seeds' order."""
    seeds_of = Queues(symbols, most)
    seeds_of.put(seeds, text[seeds])
    falling = Queues(symbols, most)
    kept = Queues(symbols, most)
    for symbol in range(symbols):
        new = falling.take(symbol)
        while len(new):
            kept.put(new, np.full(len(new), symbol, dtype=np.int16))
            left = new[new > 0] - 1
            left = left[~rising[left]]
            symbol_of = text[left]
            away = symbol_of != symbol
            falling.put(left[away], symbol_of[away])
            new = left[~away]
        seed = seeds_of.take(symbol)
        left = seed[seed > 0] - 1
        falling.put(left, text[left])
    smaller = Queues(symbols, most)
    for symbol in range(symbols - 1, -1, -1):
        ups = []
        new = smaller.take(symbol)
        if symbol == 0:
            new = np.array([len(text) - 1])
        while len(new):
            ups.append(new)
            left = new[new > 0] - 1
            left = left[rising[left]]
            symbol_of = text[left]
            away = symbol_of != symbol
            smaller.put(left[away], symbol_of[away])
            new = left[~away]
        downs = kept.take(symbol)
        left = downs[::-1]
        left = left[left > 0] - 1
        left = left[rising[left]]
        smaller.put(left, text[left])
        yield np.concatenate([downs, *(up[::-1] for up in reversed(ups))])
    for queue in (seeds_of, falling, kept, smaller):
        queue.close()


def _sort_names(names: np.ndarray, reach: int) -> np.ndarray:
    """Order of the suffixes of a string of numbers by their first ``reach`` numbers, by doubling the sorted length."""
    rank, length = names.astype(np.int64), 1
    while True:
        after = np.append(rank[length:] + 1, np.zeros(min(length, len(rank)), dtype=np.int64))[: len(rank)]
        both = rank * (int(rank.max()) + 2) + after
        distinct, rank = np.unique(both, return_inverse=True)
        length *= 2
        if length >= reach or len(distinct) == len(rank):
            return np.argsort(rank, kind="stable")


def sorted_suffixes(text: np.ndarray, depth: int, most: int = 1 << 24) -> Iterator[np.ndarray]:
    """All suffixes of ``text`` in order of their first ``depth`` symbols at least, in parts that each share a first symbol.

    ``text`` holds small non-negative numbers and ends in its only 0. Parts come
    in descending order of that symbol. At most about ``most`` positions of each
    queue stay in memory.
    """
    symbols = int(text.max()) + 1
    rising = _rising(text)
    valleys = np.flatnonzero(rising & np.insert(~rising[:-1], 0, False))
    if len(valleys) > 1:
        # First induction: sorts the stretches between valleys, which then get numbers as names.
        is_valley = np.zeros(len(text), dtype=bool)
        is_valley[valleys] = True
        order = np.concatenate([part[is_valley[part]] for part in _induce(text, rising, valleys, symbols, most)][::-1])
        ends = np.append(valleys[1:], len(text) - 1) + 1
        keys = RangeHashes(mix64(text.astype(np.uint64) + np.uint64(1))).of(valleys, ends)
        place = np.cumsum(is_valley)[order] - 1
        names = np.empty(len(valleys), dtype=np.int64)
        names[place] = np.cumsum(np.insert(keys[place][1:] != keys[place][:-1], 0, False))
        valleys = valleys[_sort_names(names, depth // 2 + 2)]
    yield from _induce(text, rising, valleys, symbols, most)
