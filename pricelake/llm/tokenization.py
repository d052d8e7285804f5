"""Token ids of whole texts, with the words met before kept per Python worker.

A tokenizer cuts a text at white space before it looks up its merges, so a
text's ids are those of its words one after another.  Most words of a corpus
repeat; each is encoded once and then read from a table.
"""

from __future__ import annotations

import os
from functools import lru_cache
from unicodedata import normalize

import numpy as np

MOST_WORDS = 1_500_000
# Marks that letters and digits before them never join; an apostrophe may.
STOPS = '!"#$%&()*+,-./:;<=>?@[]^_`{|}~'


class WordTable:
    """Encodes texts with one tokenizer file; holds at most ``MOST_WORDS`` words.

    A key is a word with the space before it left out, or with the line end
    before it left in.  Words with other white space are never held.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.alone: dict[str, bytes] = {}
        # Where a word begins shows in the ids: at a token with a space or line end in front, or after one that ends a word.
        vocabulary = self.tokenizer.get_vocab()
        self.word_end = self.tokenizer.model.end_of_word_suffix
        self.marks = np.zeros(max(vocabulary.values()) + 1, bool)
        self.marks[[k for token, k in vocabulary.items() if (token.endswith(self.word_end) if self.word_end else token[0] in "ĠĊ")]] = True

    def _encoded(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def _alone(self, text: str) -> bytes:
        if (ids := self.alone.get(text)) is None:
            ids = self.alone[text] = self._encoded(text)
        return ids

    def _learn_letters(self, words: list[str], gap: str) -> bool:
        """Encode words of letters in one call and tell them apart by their first tokens; false if that fails."""
        raw = self._encoded(gap + gap.join(words))
        marked = np.flatnonzero(self.marks[np.frombuffer(raw, "<u4")])
        stops = (4 * marked + 4 if self.word_end else np.append(4 * marked[1:], len(raw))).tolist()
        if len(stops) != len(words) or stops[-1] != len(raw):
            return False
        keys = words if gap == " " else [gap + w for w in words]
        self.known.update(zip(keys, [raw[a:b] for a, b in zip([0, *stops], stops)]))
        return True

    def _learn(self, words: set[str]) -> None:
        # A letter that falls apart when composed or lower-cased can end in an accent, and that joins stops.
        tailed = [(w, core) for w in words if w[-1] in STOPS and normalize("NFC", (core := w.rstrip(STOPS)).lstrip("\n")).lower().isalnum()]
        plain = words.difference([w for w, _ in tailed]).union([core for _, core in tailed]).difference(self.known)
        spaced = [w for w in plain if w.isalpha()]
        lined = [w[1:] for w in plain if w[0] == "\n" and w[1:].isalpha()]
        for some, gap in ((spaced, " "), (lined, "\n")):
            if some and self._learn_letters(some, gap):
                plain.difference_update(some if gap == " " else [gap + w for w in some])
        others = list(plain)
        found = self.tokenizer.encode_batch_fast([w if w[0] == "\n" else " " + w for w in others], add_special_tokens=False)
        self.known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(others, found))
        self.known.update([(w, self.known[core] + self._alone(w[len(core) :])) for w, core in tailed])

    def ids(self, text: str | None, end: int) -> bytes:
        """Ids of ``text`` (null: none) and ``end``, as little-endian unsigned 32-bit integers."""
        text, last = text or "", end.to_bytes(4, "little")
        first, *words = text.replace("\n", " \n").split(" ")
        if first.split() != [first]:
            return self._encoded(text) + last
        known = self.known
        found = list(map(known.get, words))
        if None in found:
            new = {word for word, ids in zip(words, found) if ids is None}
            # Runs of white space, other white space and spaces at the end can join: such texts are encoded whole.
            if "" in new or "\n" in new or len(" ".join(new).split()) != len(new):
                return self._encoded(text) + last
            if len(known) + len(self.alone) > MOST_WORDS:
                known.clear()
                self.alone.clear()
                new = set(words)
            self._learn(new)
            found = [known[word] if ids is None else ids for word, ids in zip(words, found)]
        return b"".join([self._alone(first), *found, last])


@lru_cache(maxsize=2)
def word_table(path: str) -> WordTable:
    """The worker's table for a tokenizer file; it outlives the task."""
    return WordTable(path)
