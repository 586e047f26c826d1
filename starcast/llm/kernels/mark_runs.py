"""Incremental token counting over runs of combining marks that the normaliser reorders.

Unicode canonical ordering sorts the marks on a base character by combining class. A new mark can
therefore be inserted in the middle of the normalised text, and recounting everything after it would
take quadratic time. Instead, each class has its own append-only segment. The dynamic program
processes the segments in order, and each segment caches its result for every incoming frontier.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Callable, Hashable
from functools import partial

# Advances a frontier over symbols, returning the new frontier and the token count delta.
Advance = Callable[[Hashable, str], tuple[Hashable, int]]

# Marks with the highest and lowest combining class, respectively.
_SORTS_LAST, _SORTS_FIRST = "\u0345", "\u0334"
# No base character composes with this many marks, and an uncomposed mark blocks later marks of the
# same class from composing.
_HEAD_MARKS = 4


def is_sorted_mark(normalise: Callable[[str], str], character: str) -> bool:
    """Check whether the normaliser reorders other marks across ``character``.

    The normaliser may use an older Unicode version than Python does.
    """
    return not normalise(_SORTS_LAST + character + _SORTS_FIRST).startswith(_SORTS_LAST)


class MarkRun:
    """An incrementally built run of combining marks in canonical order.

    ``encode_mark`` returns the symbols for one mark. ``encode_heads`` returns all symbols after the
    frontier as if the run contained only the given marks; it is called a few times per class.
    """

    def __init__(
        self,
        advance: Advance,
        encode_mark: Callable[[str], str],
        encode_heads: Callable[[str], str],
    ) -> None:
        self._stretch = partial(_Stretch, advance)
        self._spell_mark = encode_mark
        self._spell_heads = encode_heads
        self._heads: dict[int, str] = defaultdict(str)
        self._tails: dict[int, _Stretch] = defaultdict(self._stretch)
        self._in_order: list[_Stretch] = []

    def add(self, character: str) -> None:
        """Decompose ``character`` and append each mark to its combining class."""
        for mark in unicodedata.normalize("NFD", character):
            combining_class = unicodedata.combining(mark)
            if len(self._heads[combining_class]) < _HEAD_MARKS:
                self._heads[combining_class] += mark
                self._in_order = []
            else:
                self._tails[combining_class].parts.append(self._spell_mark(mark))

    def count_from(self, frontier: Hashable) -> int:
        """Count the tokens added after ``frontier`` if the text ends with the current run."""
        self._in_order = self._in_order or self._interleave()
        count = 0
        for segment in self._in_order:
            frontier, delta = segment.cross(frontier)
            count += delta
        return count

    def _interleave(self) -> list["_Stretch"]:
        """Segment the normalised heads, inserting each class's tail after its last head mark."""
        symbols = self._spell_heads("".join(self._heads.values()))
        segments = []
        for combining_class, head in sorted(self._heads.items()):
            if len(head) == _HEAD_MARKS:
                prefix, last_mark, symbols = symbols.rpartition(
                    self._spell_mark(head[-1])
                )
                segments += (
                    self._stretch(prefix + last_mark),
                    self._tails[combining_class],
                )
        return [*segments, self._stretch(symbols)]


class _Stretch:
    """A segment of symbols with memoised traversal. ``parts`` may be appended to between calls.

    Traversals that reach the same position with the same frontier continue identically, so they
    share one cache entry.
    """

    def __init__(self, advance: Advance, *parts: str) -> None:
        self.parts = list(parts)
        self._advance = advance
        self._shortcuts: dict[tuple[int, Hashable], tuple[int, Hashable, int]] = {}

    def cross(self, frontier: Hashable) -> tuple[Hashable, int]:
        position, count, path = 0, 0, []
        while position < len(self.parts):
            path.append(((position, frontier), count))
            if cached := self._shortcuts.get((position, frontier)):
                position, frontier, delta = cached
            else:
                frontier, delta = self._advance(frontier, self.parts[position])
                position += 1
            count += delta
        for cache_key, start_count in path:
            self._shortcuts[cache_key] = position, frontier, count - start_count
        return frontier, count
