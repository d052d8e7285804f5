"""Spelling variants: words one letter apart, found through a trie of letter counts, and the form each goes back to."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.running import prepare, stored

# Latin letters, a byte each: A-Z as a-z, a-z, and all from U+00C0 to U+00FF; anything else parts words.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))
LEVELS = 16
LEVEL_BYTES = 4
MOST_COUNTED = 200_000
SHARD_WORDS = 50_000


def latin_words(text: str | None) -> list[bytes]:
    """The words of a text in order, as Latin-1 bytes."""
    return (text or "").encode("latin-1", "replace").translate(LETTERS).split()


def count_words(docs: DataFrame, min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """``word, n`` of the words that all texts together hold often enough; null texts have none."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def out() -> pa.RecordBatch:
            words = [w for w in seen if len(w) >= min_letters]
            return pa.RecordBatch.from_arrays(
                [pa.array([w.decode("latin-1") for w in words], pa.string()), pa.array([seen[w] for w in words], pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                seen.update(latin_words(text.as_py()))
                if len(seen) > MOST_COUNTED:
                    yield out()
                    seen.clear()
        yield out()

    prepare(docs.sparkSession)
    counted = docs.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def letter_counts(words: list[bytes]) -> np.ndarray:
    """For each word, how many of its letters fall in each of the ``LEVELS`` groups: a and q, b and r, c and s ..."""
    letters = np.frombuffer(b"".join(words), np.uint8)
    owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
    counts = np.bincount(owner * LEVELS + (letters - 1) % LEVELS, minlength=len(words) * LEVELS)
    return counts.astype(np.uint32).reshape(-1, LEVELS)


def one_edit(a: bytes, b: bytes) -> bool:
    """True if one letter inserted into ``a``, or one replaced, gives ``b``."""
    for i, (x, y) in enumerate(zip(a, b)):
        if x != y:
            return a[i + 1 - len(b) + len(a):] == b[i + 1:]
    return len(a) != len(b)


class Leaf(list):
    """Words with the same letter counts."""

    def by_half(self, letters: int) -> dict[tuple[bool, bytes], list[bytes]]:
        """The words by either half, cut for partners of ``letters`` letters: one edit leaves one half as it was."""
        cut = letters // 2
        if letters not in self.__dict__.setdefault("halves", {}):
            index = self.halves[letters] = defaultdict(list)
            for word in self:
                index[True, word[:cut]].append(word)
                index[False, word[cut + len(word) - letters:]].append(word)
        return self.halves[letters]


def build_trie(words: list[bytes], first: int) -> dict:
    """Words arranged by their letter counts, group after group from group ``first`` on."""
    root: dict = {}
    for word, counts in zip(words, letter_counts(words)[:, first:].tolist()):
        node = root
        for count in counts[:-1]:
            node = node.setdefault(count, {})
        node.setdefault(counts[-1], Leaf()).append(word)
    return root


def near_words(ours, theirs, surplus: int, deficit: int) -> Iterator[tuple[bytes, bytes]]:
    """Pairs of words one edit apart, one from each of two tries, by depth-first search.

    The second word may have one letter more than the first in one group
    (``surplus``) and one less in a later group (``deficit``).  The search
    follows only branches within what is left of both.  A lack before any
    surplus is the same pair seen from its other word.
    """
    if isinstance(ours, Leaf):
        index, cut = theirs.by_half(len(ours[0])), len(ours[0]) // 2
        for word in ours:
            for other in index.get((True, word[:cut]), ()):
                if (ours is not theirs or word < other) and one_edit(word, other):
                    yield word, other
            for other in index.get((False, word[cut:]), ()):
                if other[:cut] != word[:cut] and (ours is not theirs or word < other) and one_edit(word, other):
                    yield word, other
        return
    for count, branch in ours.items():
        if count in theirs:
            yield from near_words(branch, theirs[count], surplus, deficit)
        if surplus and count + 1 in theirs:
            yield from near_words(branch, theirs[count + 1], 0, 1)
        if deficit and count - 1 in theirs:
            yield from near_words(branch, theirs[count - 1], 0, 0)


def _branch_depth(words: DataFrame) -> int:
    """The least number of upper levels that cuts the trie into branches of at most ``SHARD_WORDS`` words.

    One number a level reaches the driver.
    """
    leaves = words.groupBy("counts").agg(F.count("*").alias("n"))
    levels = leaves.select("n", F.posexplode(F.transform(F.sequence(F.lit(1), F.lit(LEVELS - 1)), lambda k: F.substring("counts", F.lit(1), k * LEVEL_BYTES))).alias("k", "top"))
    largest = dict(levels.groupBy("k", "top").agg(F.sum("n").alias("n")).groupBy("k").agg(F.max("n")).collect())
    return next((k + 1 for k in sorted(largest) if largest[k] <= SHARD_WORDS), LEVELS - 1)


def _with_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [w.encode("latin-1") for w in batch.column(0).to_pylist()]
        counts = [row.tobytes() for row in letter_counts(words)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts, pa.binary())], ["word", "n", "counts"])


def _to_branches(depth: int):
    """Send each word to its own branch of the trie and to those that the budget lets a search enter.

    ``spent`` says how: nothing, a surplus, or a surplus and a deficit after it.
    """
    steps = [(0, ())] + [(1, (i,)) for i in range(depth)] + [(2, pair) for pair in combinations(range(depth), 2)]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint32).reshape(-1, LEVELS)[:, :depth].astype(np.int64)
            for spent, levels in steps:
                top = counts.copy()
                for level, change in zip(levels, (1, -1)):
                    top[:, level] += change
                keep = np.flatnonzero((top >= 0).all(axis=1))
                if len(keep):
                    rows = batch.take(pa.array(keep))
                    branch = pa.array([row.tobytes() for row in top[keep].astype(np.uint32)], pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [branch, pa.array(np.full(len(keep), spent, np.int32)), rows.column(0), rows.column(1)], ["branch", "spent", "word", "n"])

    return deal


def _search_branch(depth: int):
    """Near words within one branch: for each word how many, and the most frequent of them."""
    def search(branch: pa.Table) -> pa.Table:
        groups: list[list[bytes]] = [[], [], []]
        counts = {}
        for spent, word, n in zip(*(branch.column(c).to_pylist() for c in ("spent", "word", "n"))):
            raw = word.encode("latin-1")
            groups[spent].append(raw)
            counts[raw] = n
        tries = [build_trie(words, depth) if words else {} for words in groups]
        found: dict[bytes, tuple[int, int, bytes]] = {}
        for trie, budget in zip(tries, ((1, 0), (0, 1), (0, 0))):
            for pair in near_words(trie, tries[0], *budget):
                for word, other in (pair, pair[::-1]):
                    n_near, rank, best = found.get(word, (0, 1, b""))
                    found[word] = (n_near + 1, *min((rank, best), (-counts[other], other)))
        words = list(found)
        near, ranks, best = zip(*found.values()) if found else ((), (), ())
        text = lambda values: pa.array([v.decode("latin-1") for v in values], pa.string())
        return pa.table({"word": text(words), "n_near": pa.array(near, pa.int64()), "rank": pa.array(ranks, pa.int64()), "best": text(best)})

    return search


def _follow(forms: DataFrame) -> DataFrame:
    """``word, root``: where the forms (``word, form``) lead in the end.

    Every pass doubles the length of the way behind a word, and a form is at
    least twice as frequent as the word before it, so passes are few.
    """
    roots, left = stored(forms.select("word", F.col("form").alias("root")), "roots"), None
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        left = roots.filter("moved").isEmpty()
        roots = roots.drop("moved")
        if left:
            return roots


def group_variants(words: DataFrame, min_ratio: int = 2) -> DataFrame:
    """Group words with the more frequent words that they are variants of.

    ``words`` holds ``word, n``: distinct words of Latin letters (code points up
    to U+00FF) and their counts.  Two words are near if one inserted, deleted or
    replaced letter makes one of the other.  A word's form is its near word of
    largest count (ties: first in code-point order) if that is at least
    ``min_ratio`` times its own; forms are followed to the root.  Returns ``word,
    form, root, n, n_near, form_n`` for every word; one without a form is its own
    root.  An empty table gives an empty result.

    Spark cuts the trie into branches of bounded size by its upper levels; each
    is searched by one task.  A common word is one row like any other.
    """
    if min_ratio < 2:
        raise ValueError("min_ratio must be at least 2, or forms could lead in a circle")
    prepare(words.sparkSession)
    known = stored(words.select("word", "n").mapInArrow(_with_counts, "word string, n long, counts binary"), "words")
    depth = _branch_depth(known)
    dealt = known.mapInArrow(_to_branches(depth), "branch binary, spent int, word string, n long")
    near = dealt.groupBy("branch").applyInArrow(_search_branch(depth), "word string, n_near long, rank long, best string")
    best = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("rank", "best")).alias("best"))
    fits = -F.col("best.rank") >= min_ratio * F.col("n")
    forms = stored(known.drop("counts").join(best, "word", "left").select(
        "word", F.when(fits, F.col("best.best")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(fits, -F.col("best.rank")).alias("form_n")), "forms")
    roots = _follow(forms.filter("form is not null"))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
