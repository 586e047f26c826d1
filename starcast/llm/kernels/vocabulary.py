"""Two automata over a subword vocabulary, with lazily constructed states.

:class:`Matcher` finds the tokens that end at each position of a text. :class:`MergeOrder` checks
which tokens can be adjacent: a token sequence is the byte-pair encoding of its text if and only if
each adjacent pair is the encoding of its own text (Berglund, Martens and van der Merwe,
"Constructing a BPE Tokenization DFA", 2024).
"""

from collections.abc import Callable, Hashable, Iterable
from functools import partial
from math import inf
from typing import Any, NamedTuple

# Sentinel that precedes the first token.
START = ""
# An automaton's caches are cleared after this many entries, about 40 MB.
REMEMBERED = 1_000_000


class MemoDict(dict):
    """A dictionary that computes and caches values for missing keys."""

    __slots__ = ("_compute",)

    def __init__(self, compute: Callable[[Any], Any]) -> None:
        self._compute = compute

    def __missing__(self, key: Hashable) -> Any:
        value = self[key] = self._compute(key)
        return value


class State(MemoDict):
    """Maps a symbol to the next state. ``arcs`` describes the tokens that end here."""

    __slots__ = ("arcs",)


class Matcher:
    """An Aho-Corasick automaton. ``build_arcs`` turns the matched text's suffixes into arcs."""

    def __init__(
        self, tokens: Iterable[str], build_arcs: Callable[[list[str]], Any]
    ) -> None:
        self._prefixes = {
            token[:end] for token in tokens for end in range(2, len(token) + 1)
        }
        self._describe = build_arcs
        self._states = MemoDict(self._new_state)
        self._moves = 0
        self.start = self._states[""]

    def _new_state(self, text: str) -> State:
        state = State(partial(self._move, text))
        state.arcs = self._describe([text[start:] for start in range(len(text))])
        return state

    def _move(self, text: str, symbol: str) -> State:
        self._moves += 1
        if self._moves % REMEMBERED == 0:
            _clear_caches(self._states.values())
        text += symbol
        while len(text) > 1 and text not in self._prefixes:
            text = text[1:]
        return self._states[text]


class _MergeHistory(NamedTuple):
    """The rank of each merge that builds a token, and the first and last parts before it."""

    ranks: list[float]
    firsts: list[str]
    lasts: list[str]


class MergeOrder:
    """Checks whether BPE can emit two tokens in sequence, via ``may_follow[token][previous]``.

    Merges are applied lowest rank first, with ties broken left to right.
    """

    def __init__(
        self,
        split_symbols: Callable[[str], list[str]],
        get_rank: Callable[[str, str], float],
    ) -> None:
        self._symbols_of = split_symbols
        self._rank_of = get_rank
        self._histories = MemoDict(self._history)
        self._verdicts = 0
        self.may_follow = MemoDict(
            lambda token: MemoDict(partial(self._stay_apart, right=token))
        )

    def _history(self, token: str) -> _MergeHistory | None:
        parts = self._symbols_of(token)
        history = _MergeHistory([], [], [])
        while True:
            ranks = [*map(self._rank_of, parts, parts[1:]), inf]
            pos = ranks.index(min(ranks))
            history.ranks.append(ranks[pos])
            history.firsts.append(parts[0])
            history.lasts.append(parts[-1])
            if ranks[pos] == inf:
                return history if len(parts) == 1 else None
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Replay both tokens' merges and check that no cross-boundary merge takes priority."""
        self._verdicts += 1
        if self._verdicts % REMEMBERED == 0:
            _clear_caches(self.may_follow.values())
        if self._histories[right] is None or left == START:
            return self._histories[right] is not None
        left_ranks, _, left_suffixes = self._histories[left]
        right_ranks, right_prefixes, _ = self._histories[right]
        left_index = right_index = 0
        while True:
            left_rank = left_ranks[left_index]
            right_rank = right_ranks[right_index]
            boundary_rank = self._rank_of(
                left_suffixes[left_index], right_prefixes[right_index]
            )
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank > right_rank:
                right_index += 1
            elif left_rank < inf:
                left_index += 1
            else:
                return True


def _clear_caches(caches: Iterable[MemoDict]) -> None:
    for cache in caches:
        cache.clear()
