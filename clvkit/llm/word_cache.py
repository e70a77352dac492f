"""A bounded cache of per-word results for the tokenizing operators."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from typing import Any

#: One space between two other characters; no token of the supported
#: vocabularies reaches across it from the left.
WORD_GAP = re.compile(r"(?<=\S) (?=\S)")

LONGEST = 64


class WordCache(dict):
    """Maps words to results; ``compute`` gets the unknown words of a text.

    Running text repeats most of its words, so a worker computes each frequent
    word once.  At ``limit`` entries the cache starts afresh, and words of over
    ``LONGEST`` characters are not kept, which bounds the worker's memory whatever the
    corpus holds.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable[Any]], limit: int = 200_000):
        super().__init__()
        self._compute = compute
        self._limit = limit

    def results(self, words: list[str]) -> list[Any]:
        missing = [w for w in set(words) if w not in self]
        if missing:
            if len(self) + len(missing) > self._limit:
                self.clear()
                missing = list(set(words))
            new = dict(zip(missing, self._compute(missing)))
            short = {w: r for w, r in new.items() if len(w) <= LONGEST}
            self.update(short)
            if len(short) < len(new):
                return [new[w] if w in new else self[w] for w in words]
        return list(map(self.__getitem__, words))
