"""Suffix order of a byte string by induced sorting, with queues that go to disk.

Suffixes at local minima of the text are sorted first: their stretches are
named by one induction, and recursion on pairs of names orders them.  A second
induction then sorts all other suffixes from them: taking suffixes in order,
the one that starts a byte earlier joins the queue of its first byte, already
in place.  Queues are read once from front to back, so long ones lie in
temporary files of the task.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np

CHUNK = 1 << 20
MOST_HELD = 1 << 26


class Queue:
    """Positions in the order they were added; beyond ``MOST_HELD`` they go to a file that vanishes with the queue."""

    def __init__(self) -> None:
        self.parts: list[np.ndarray] = []
        self.held, self.file = 0, None

    def add(self, positions: np.ndarray) -> None:
        if self.held + len(positions) > MOST_HELD:
            self.file = self.file or tempfile.TemporaryFile()
            self.file.seek(0, 2)
            for part in self.parts:
                part.tofile(self.file)
            self.parts, self.held = [], 0
        self.parts.append(positions)
        self.held += len(positions)

    def chunks(self, backwards: bool = False) -> Iterator[np.ndarray]:
        """All positions in pieces; backwards from the last to the first."""
        held = [np.concatenate(self.parts)] if self.parts else []
        if backwards:
            yield from (part[::-1] for part in held)
        if self.file:
            starts = range(0, self.file.seek(0, 2), 8 * CHUNK)
            for start in reversed(starts) if backwards else starts:
                self.file.seek(start)
                part = np.frombuffer(self.file.read(8 * CHUNK), np.int64)
                yield part[::-1] if backwards else part
        if not backwards:
            yield from held

    def take(self) -> "Queue":
        """Move all positions to a queue of their own."""
        taken = Queue()
        taken.parts, taken.held, taken.file = self.parts, self.held, self.file
        self.parts, self.held, self.file = [], 0, None
        return taken


def _rising(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; the last is."""
    places = np.arange(len(text))
    changes = np.append(text[1:] != text[:-1], True)
    following = np.minimum.accumulate(np.where(changes, places, len(text))[::-1])[::-1]
    return np.append(text[:-1] < text[1:], True)[following]


def _deal(text: np.ndarray, positions: np.ndarray, queues: list[Queue]) -> None:
    """Add positions to the queues of their first bytes, keeping their order."""
    if len(positions):
        first = text[positions]
        order = np.argsort(first, kind="stable")
        first, positions = first[order], positions[order]
        starts = np.flatnonzero(first[1:] != first[:-1]) + 1
        for start, stop in zip([0, *starts], [*starts, len(first)]):
            queues[first[start]].add(positions[start:stop])


def _induce(text: np.ndarray, rising: np.ndarray, minima: np.ndarray) -> Iterator[np.ndarray]:
    """All suffixes, from the last to the first, given those at the local minima in order."""
    size = int(text.max()) + 1
    seeds, falling, climbing = ([Queue() for _ in range(size)] for _ in range(3))
    _deal(text, minima, seeds)
    last = np.array([len(text) - 1])  # precedes every other suffix with its first byte
    before = last - 1
    _deal(text, before[(before >= 0) & ~rising[before]], falling)
    done = [Queue() for _ in range(size)]
    for byte in range(size):
        while falling[byte].parts or falling[byte].file:
            for part in falling[byte].take().chunks():
                done[byte].add(part)
                before = part[part > 0] - 1
                _deal(text, before[~rising[before]], falling)
        for part in seeds[byte].chunks():
            before = part[part > 0] - 1
            _deal(text, before[~rising[before]], falling)
    for byte in range(size - 1, -1, -1):
        while climbing[byte].parts or climbing[byte].file:
            for part in climbing[byte].take().chunks():
                yield part
                before = part[part > 0] - 1
                _deal(text, before[rising[before]], climbing)
        for part in done[byte].chunks(backwards=True):
            yield part
            before = part[part > 0] - 1
            _deal(text, before[rising[before]], climbing)


def _pair_ranks(names: np.ndarray, span: int, depth: int) -> np.ndarray:
    """Ranks of the suffixes of ``names`` by their first ``depth`` names; each name stands for ``span``."""
    top = int(names.max()) + 1
    if span >= depth or top == len(names):
        return names
    beyond = np.zeros_like(names)
    beyond[: len(names) - span] = names[span:] + 1
    _, paired = np.unique(names * (top + 1) + beyond, return_inverse=True)
    return _pair_ranks(paired, 2 * span, depth)


def sorted_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Start of every suffix of ``text`` (small unsigned integers) but the last, ordered by at least ``depth`` bytes."""
    rising = _rising(text)
    minima = np.flatnonzero(rising[1:-1] & ~rising[:-2]) + 1
    if len(minima) > 1:
        at = np.zeros(len(text), bool)
        at[minima] = True
        order = np.concatenate([part[at[part]] for part in _induce(text, rising, minima)])[::-1]
        stops = np.zeros(len(text), np.int64)
        stops[minima] = np.append(minima[1:], len(text) - 1)
        # Neighbours share a name if their stretches, up to the next minimum, are equal.
        a, b = order[:-1], order[1:]
        equal = stops[a] - a == stops[b] - b
        active, offset = np.flatnonzero(equal), 0
        while len(active):
            same = text[a[active] + offset] == text[b[active] + offset]
            equal[active[~same]] = False
            active = active[same]
            active = active[a[active] + offset < stops[a[active]]]
            offset += 1
        names = np.empty(len(text), np.int64)
        names[order] = np.concatenate([[0], np.cumsum(~equal)])
        ranks = _pair_ranks(names[minima], 1, depth)
        minima = minima[np.argsort(ranks, kind="stable")]
    return np.concatenate([np.zeros(0, np.int64), *_induce(text, rising, minima)])[::-1]
