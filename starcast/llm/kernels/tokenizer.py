"""A caching wrapper around ``tokenizers`` that gives identical ids, encoding only unseen words."""

import json
import re
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from starcast.llm.kernels.fragments import FragmentCache
from starcast.llm.kernels.ragged import Ragged
from starcast.llm.kernels.vocabulary import MemoDict

# The pre-tokenizer split and whitespace normaliser used by word-level BPE tokenizers.
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_COLLAPSE_SPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_HANGUL_VOWELS_AND_FINALS = range(0x1160, 0x1200)


def _byte_class(pattern: bytes) -> np.ndarray:
    return np.array([bool(re.match(pattern, bytes([byte]))) for byte in range(256)])


# UTF-8 byte classes. 0xC3, 0xD0 and 0xD1 are the lead bytes of Latin-1 and Cyrillic letters,
# and 0xC3 also of the multiplication and division signs.
_ASCII_LETTER = _byte_class(rb"[A-Za-z]")
_LETTER_LEAD = _byte_class(rb"[\xc3\xd0\xd1]")
_SIGN_END = _byte_class(rb"[\x97\xb7]")
_WORD_START = _byte_class(rb"[0-9A-Za-z\xc3-\xe0\xe4-\xf4]")
# Possible last and second-to-last bytes of a whitespace character.
_SPACE_END = _byte_class(rb"[\x00-\x20]")
_WITHIN_SPACE = _byte_class(rb"[\x80\x81\x9a\xa0\xc2]")
# Characters that may form one token with the letters after them.
_LETTER_PREFIX = _byte_class(rb"[\x00-\x20'|]")


class CachedTokenizer:
    """Encodes whole texts without adding special tokens, truncating or padding."""

    def __init__(self, file_content: bytes) -> None:
        self._library = load_tokenizer(file_content)
        self._by_word = supports_word_splitting(json.loads(file_content))
        self._plain_words = PlainWordEncoder(self._library) if self._by_word else None
        self._cache = FragmentCache(self._encode_fragments)

    def encode(self, texts: pa.Array | pa.ChunkedArray, end_id: int) -> Ragged:
        """Encode each text as uint32 token ids, followed by ``end_id``."""
        content = Ragged.of_bytes(texts)
        split_mask = (
            find_word_boundaries(content.values)
            if self._by_word
            else np.zeros(len(content.values), bool)
        )
        return self._cache.apply(content, split_mask).view(np.uint32).with_last(end_id)

    def _encode_fragments(self, fragments: list[str]) -> Iterator[bytes]:
        tokenize = self._library.model.tokenize
        for fragment in fragments:
            if symbols := self._by_word and self._plain_words.spell(fragment):
                ids = [token.id for token in tokenize("".join(symbols))]
            else:
                ids = self._library.encode(fragment, add_special_tokens=False).ids
            yield array("I", ids).tobytes()


class PlainWordEncoder:
    """Normalises and pre-tokenizes words of context-independent letters, one letter at a time."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.normalise = (
            str if tokenizer.normalizer is None else tokenizer.normalizer.normalize_str
        )
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._letters = MemoDict(self._spell_letter)
        self._space = "".join(word for word, _ in self.split(" "))

    def spell(self, word: str) -> list[str] | None:
        """Return the model's symbols for each character.

        Return ``None`` unless the word is only letters, with an optional leading space.
        """
        symbols = list(map(self._letters.__getitem__, word))
        if word[0] == " " and len(word) > 1:
            symbols[0] = self._space
        return None if None in symbols else symbols

    def _spell_letter(self, character: str) -> str | None:
        (word, _), *rest = self.split(f"a{self.normalise(character)}a")
        return None if rest or combines_with_previous(character) else word[1:-1]


def combines_with_previous(character: str) -> bool:
    """Return whether normalisation may compose a character with the preceding ones."""
    return (
        unicodedata.category(character)[0] == "M"
        or ord(character) in _HANGUL_VOWELS_AND_FINALS
    )


def load_tokenizer(file_content: bytes) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled."""
    tokenizer = Tokenizer.from_buffer(file_content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def supports_word_splitting(config: dict) -> bool:
    """Return whether a tokenizer is byte-level or word-level, so splitting by word is safe."""
    *splits, last_step = _get_steps(config["pre_tokenizer"], "pretokenizers") or [{}]
    normalisers = [
        {"type": "NFC"},
        {"type": "Lowercase"},
        *[_COLLAPSE_SPACE] * len(splits),
    ]
    options = ("single_word", "lstrip", "rstrip", "normalized")
    return (
        last_step.get("type") == "ByteLevel"
        and not last_step["add_prefix_space"]
        and splits == ([] if last_step.get("use_regex", True) else [_WORD_SPLIT])
        and all(
            step in normalisers
            for step in _get_steps(config["normalizer"], "normalizers")
        )
        and all(
            re.fullmatch(r"<\|[a-z]+\|>", token["content"])
            and not any(map(token.get, options))
            for token in config["added_tokens"]
        )
    )


def find_word_boundaries(content: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes before which a supported tokenizer always splits.

    These are a single space or newline before a word, the word after such a newline, and most
    boundaries between letters and other ASCII. The splits also hold for every prefix of the text.
    """
    inner = content[2:-1]
    positions = 2 + np.flatnonzero(
        (inner < 0x80) & ((inner | 0x20) - np.uint8(ord("a")) >= 26)
    )
    lead, previous, current, following = (
        content[positions + offset] for offset in (-2, -1, 0, 1)
    )
    after_letter = _ASCII_LETTER[previous] | _LETTER_LEAD[lead] & ~_SIGN_END[previous]
    single_separator = (
        ~_SPACE_END[previous] & ~_WITHIN_SPACE[lead] & _WORD_START[following]
    )
    single_space, single_newline = (
        single_separator & (current == ord(sep)) for sep in " \n"
    )

    split_mask = np.zeros(len(content), bool)
    split_mask[positions] = (
        single_space | single_newline | after_letter & (current != ord("|"))
    )
    split_mask[
        positions[single_newline | _ASCII_LETTER[following] & ~_LETTER_PREFIX[current]]
        + 1
    ] = True
    return split_mask


def _get_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []
