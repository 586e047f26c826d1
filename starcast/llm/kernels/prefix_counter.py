"""Count the tokens in every prefix of a text using dynamic programming.

Dropping the last token of a byte-pair encoding gives the encoding of the remaining prefix. So, of
the tokens that end at a position, exactly one can follow the last token recorded at its start
position, and the count at its end is the count at its start plus one.
"""

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial, reduce
from itertools import accumulate, groupby
from math import inf
from operator import getitem, sub
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from starcast.llm.kernels.fragments import FragmentCache
from starcast.llm.kernels.mark_runs import MarkRun, is_sorted_mark
from starcast.llm.kernels.ragged import Ragged
from starcast.llm.kernels.tokenizer import (
    PlainWordEncoder,
    combines_with_previous,
    load_tokenizer,
    supports_word_splitting,
    find_word_boundaries,
)
from starcast.llm.kernels.vocabulary import START, Matcher, MemoDict, MergeOrder, State

# A symbol is a UTF-8 byte in the byte-level alphabet, or one of these sentinels, which sort last.
_NEW_WORD, _SPECIAL_TOKEN, _WORD_END = map(chr, range(0x200, 0x203))
# Pre-tokenizing a character can depend on this many following characters, as in 're.
_LOOKAHEAD = 2
# Typical text has fewer combining marks per letter than this. Steps over longer runs are not cached.
_MAX_SHORT_RUN_MARKS = 16


class _Step(NamedTuple):
    """The result of consuming a character: final symbols, and tentative ones if the text ends."""

    certain: str
    tentative: str
    word_so_far: str
    undecided: str


class _Frontier(NamedTuple):
    """The tail of a table that later tokens can depend on, with counts relative to its total."""

    matched: str
    tokens: tuple[str, ...]
    inner: tuple[int, ...]


class _Table:
    """Dynamic programming table holding the matcher state, last token and counts per symbol.

    ``inner`` is the token count if the word continues, and ``totals`` if the text ends here.
    """

    __slots__ = ("states", "tokens", "inner", "totals")

    def __init__(self, start: State) -> None:
        self.states = [start]
        self.tokens = [START]
        self.inner = [0]
        self.totals = [0]

    def extend(self, symbols: str) -> None:
        states = self.states
        tokens = self.tokens
        inner = self.inner
        totals = self.totals
        state = states[-1]
        for symbol in symbols:
            if symbol >= _NEW_WORD:
                state, token = states[0], START
                count = total = totals[-1] + (symbol == _SPECIAL_TOKEN)
            else:
                state = state[symbol]
                inner_arcs, word_end_arcs, _ = state.arcs
                for offset, _, may_follow in word_end_arcs:
                    if may_follow[tokens[offset]]:
                        total = inner[offset] + 1
                        break
                for offset, token, may_follow in inner_arcs:
                    if may_follow[tokens[offset]]:
                        count = inner[offset] + 1
                        break
            states.append(state)
            tokens.append(token)
            inner.append(count)
            totals.append(total)

    def total_after(self, symbols: str) -> int:
        """Return the token count if the text ended with ``symbols``. The table is unchanged."""
        size = len(self.totals)
        self.extend(symbols)
        total = self.totals[-1]
        del (
            self.states[size:],
            self.tokens[size:],
            self.inner[size:],
            self.totals[size:],
        )
        return total

    def frontier(self) -> _Frontier:
        *_, matched = self.states[-1].arcs
        tail_start = -len(matched) - 1
        inner = (count - self.totals[-1] for count in self.inner[tail_start:])
        return _Frontier(matched, tuple(self.tokens[tail_start:]), tuple(inner))


class PrefixCounter:
    """Counts prefix tokens for byte-level or word-level BPE, matching ``tokenizers`` exactly."""

    def __init__(self, file_content: bytes) -> None:
        config = parse_tokenizer_config(file_content)
        model = config["model"]
        self._suffix = model["end_of_word_suffix"] or ""
        symbols = {token: self._spell(token) for token in model["vocab"]}
        self._tokens = {token: token for token in symbols.values()}
        pairs = (
            pair.split() if isinstance(pair, str) else pair for pair in model["merges"]
        )
        ranks = {
            (symbols[left], symbols[right]): rank
            for rank, (left, right) in enumerate(pairs)
        }
        split_symbols = re.compile(f".{_WORD_END}?", re.DOTALL).findall
        self._order = MergeOrder(split_symbols, lambda *pair: ranks.get(pair, inf))
        self._matcher = Matcher(
            (token.rstrip(_WORD_END) for token in self._tokens), self._arcs
        )

        self._words = PlainWordEncoder(load_tokenizer(file_content))
        to_symbols = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._symbols = MemoDict(lambda character: to_symbols(character)[0][0])
        self._is_sorted = MemoDict(
            partial(is_sorted_mark, self._words.normalise)
        ).__getitem__
        self._specials = tuple(token["content"] for token in config["added_tokens"])
        self._openings = {
            text[:end] for text in self._specials for end in range(1, len(text))
        }
        self._step = lru_cache(1 << 16)(self._take_step)
        self._cache = FragmentCache(self._increments)

    def count(self, texts: pa.Array) -> pa.Array:
        """Return a list per text, where item ``k`` is the token count of ``text[:k]``."""
        content = Ragged.of_bytes(texts)
        deltas = self._cache.apply(content, find_word_boundaries(content.values)).view(
            np.int16
        )
        size = len(deltas.values) + len(texts)
        counts = Ragged.of_lengths(np.zeros(size, np.int32), deltas.lengths() + 1)
        for row_deltas, row in zip(deltas.rows(), counts.rows()):
            np.cumsum(row_deltas, dtype=np.int32, out=row[1:])
        return counts.to_lists()

    def _spell(self, token: str) -> str:
        stripped = token.removesuffix(self._suffix)
        return stripped + _WORD_END * (stripped != token)

    def _arcs(self, suffixes: list[str]) -> tuple[list[tuple], list[tuple], str]:
        """Return arcs for word-internal and word-final tokens ending here, and the matched text."""
        inner_arcs, word_end_arcs = [
            [
                (-len(suffix), token, self._order.may_follow[token])
                for suffix in suffixes
                if (token := self._tokens.get(suffix + marker))
            ]
            for marker in ("", _WORD_END * bool(self._suffix))
        ]
        return inner_arcs, word_end_arcs, max(suffixes, key=len, default="")

    def _increments(self, fragments: list[str]) -> Iterator[bytes]:
        for fragment in fragments:
            totals = self._count_word(fragment) or self._count_any(fragment)
            yield array("h", map(sub, totals[1:], totals)).tobytes()

    def _count_word(self, word: str) -> list[int] | None:
        """Fast path for plain letters, which never affect how earlier ones normalise or split."""
        if not (symbols := self._words.spell(word)):
            return None
        table = _Table(self._matcher.start)
        table.extend("".join(symbols))
        return list(
            map(table.totals.__getitem__, accumulate(map(len, symbols), initial=0))
        )

    def _count_any(self, fragment: str) -> list[int]:
        table = _Table(self._matcher.start)
        totals = [0]
        step = _Step("", "", "", "")
        for part in (
            fragment if len(fragment) < _MAX_SHORT_RUN_MARKS else self._parts(fragment)
        ):
            if len(part) > 1:
                totals.extend(self._count_run(table, step, part))
                step = step._replace(undecided=step.undecided + part)
            else:
                take_step = (
                    self._step
                    if len(step.undecided) < _MAX_SHORT_RUN_MARKS
                    else self._take_step
                )
                step = take_step(step.word_so_far, step.undecided + part)
                table.extend(step.certain)
                totals.append(table.total_after(step.tentative))
        return totals

    def _parts(self, fragment: str) -> Iterator[str]:
        """Yield single characters, keeping long runs of reorderable combining marks together."""
        for is_reorderable, characters in groupby(fragment, self._is_sorted):
            run = "".join(characters)
            yield from (
                [run] if is_reorderable and len(run) >= _MAX_SHORT_RUN_MARKS else run
            )

    def _count_run(self, table: _Table, prev_step: _Step, marks: str) -> Iterator[int]:
        """Yield the token count after each reorderable mark in a run. The table is unchanged."""

        def encode_heads(heads: str) -> str:
            step = self._take_step(prev_step.word_so_far, prev_step.undecided + heads)
            return step.certain + step.tentative

        run = MarkRun(self._advance, self._symbols.__getitem__, encode_heads)
        frontier = table.frontier()
        for mark in marks:
            run.add(mark)
            yield table.totals[-1] + run.count_from(frontier)

    def _advance(self, frontier: _Frontier, symbols: str) -> tuple[_Frontier, int]:
        table = _Table(self._matcher.start)
        table.states.append(reduce(getitem, frontier.matched, self._matcher.start))
        table.tokens, table.inner = list(frontier.tokens), list(frontier.inner)
        table.extend(symbols)
        return table.frontier(), table.totals[-1]

    def _take_step(self, context: str, pending: str) -> _Step:
        """Normalise and pre-tokenize ``pending``, given the preceding word's tail as context."""
        if special := next(filter(pending.endswith, self._specials), None):
            prev_step = self._take_step(context, pending.removesuffix(special))
            return _Step(
                prev_step.certain + prev_step.tentative + _SPECIAL_TOKEN, "", "", ""
            )

        stable_length = self._certain_length(pending)
        stable = context + self._words.normalise(pending[:stable_length])
        window = stable + self._words.normalise(pending[stable_length:])
        symbols, last_word = [""] * len(window), ""
        for _, (start, end) in self._words.split(window):
            symbols[start:end] = map(self._symbols.__getitem__, window[start:end])
            symbols[start] = _NEW_WORD + symbols[start]
            if start < len(stable) <= end:
                last_word = stable[start:][-_LOOKAHEAD - 1 :]
        finalised = symbols[len(context) : len(stable)]
        tentative = symbols[len(stable) :]
        return _Step(
            "".join(finalised), "".join(tentative), last_word, pending[stable_length:]
        )

    def _certain_length(self, text: str) -> int:
        """Return the prefix length that no later accent, contraction or special token can alter."""
        special_start = text.rfind("<")
        end = special_start if text[special_start:] in self._openings else len(text)
        starts = [pos for pos in range(end) if self._stands_alone(text, pos)]
        return starts[-_LOOKAHEAD] if len(starts) >= _LOOKAHEAD else 0

    def _stands_alone(self, text: str, pos: int) -> bool:
        """Check that normalisation neither reorders a character nor composes it with prior ones."""
        character = text[pos]
        normalise = self._words.normalise
        if self._is_sorted(character):
            return False
        if not combines_with_previous(character):
            return True
        return normalise(text[:pos]) + normalise(character) == normalise(
            text[: pos + 1]
        )


def parse_tokenizer_config(file_content: bytes) -> dict:
    """Parse a tokenizer file, raising ``ValueError`` if exact prefix counts are unsupported."""
    config = json.loads(file_content)
    model = config["model"]
    options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    if (
        model["type"] != "BPE"
        or any(map(model.get, options))
        or not supports_word_splitting(config)
    ):
        raise ValueError("prefix counts need a byte-level or word-level BPE tokenizer")
    return config
