"""Encoding texts word by word, each distinct word once.

A sub-word tokenizer never joins characters across the start of a word, so the tokens of a text are
those of its words in a row. Natural text repeats its words; a cache of them saves most of the work.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

# Words a cache holds; once full, further words are encoded again where they occur. A million take
# about 250 MB of a worker's memory.
CACHE_WORDS = 300_000
# Longer words, as in texts without spaces, hardly come again and would fill the memory.
KEPT_CHARS = 100

# A space after white space belongs to that white space: such texts are split with more care.
_SPACE_RUN = re.compile(r"\s ")
_WORD_START = re.compile(r"(?<=\S)(?= )")


def split_words(text: str) -> list[str]:
    """The text cut before each space that follows a character other than white space.

    All pieces but the first lose that space; joining the pieces by a space gives the text back.
    """
    if text[:1] != " " and not _SPACE_RUN.search(text):
        return text.split(" ")
    first, *rest = _WORD_START.split(text)
    return [first, *(piece[1:] for piece in rest)]


class WordCache[V]:
    """Values of words, computed in bulk by ``encode`` for those not seen before.

    Words are encoded with the space before them; the first word of a text has one only if
    ``space_first`` says that the tokenizer puts it there.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[V]], space_first: bool = False, size: int = CACHE_WORDS) -> None:
        self.encode, self.size = encode, size
        self.known: dict[str, V] = {}
        self.before_first = " " if space_first else ""
        self.known_first: dict[str, V] = self.known if space_first else {}

    def _learn(self, known: dict[str, V], before: str, words: set[str]) -> list[str]:
        """Make sure that ``known`` has all ``words``; returns those that it should forget after use."""
        new = [w for w in words if w not in known]
        known.update(zip(new, self.encode([before + w for w in new])))
        room = max(0, self.size - len(known) + len(new))
        return [w for i, w in enumerate(new) if i >= room or len(w) > KEPT_CHARS]

    def texts(self, texts: list[str]) -> list[list[V]]:
        """For each text, the values of its words in order."""
        split = [split_words(t) for t in texts]
        firsts = [words.pop(0) for words in split]
        passing = [(self.known_first, self._learn(self.known_first, self.before_first, set(firsts)))]
        passing.append((self.known, self._learn(self.known, " ", set().union(*split))))
        values = [[self.known_first[first], *map(self.known.__getitem__, rest)] for first, rest in zip(firsts, split)]
        for known, words in passing:
            for word in words:
                del known[word]
        return values
