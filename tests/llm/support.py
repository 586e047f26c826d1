"""Small synthetic corpora and row-by-row reference implementations of the operators."""

import random
import re
from collections.abc import Iterable
from functools import cache
from itertools import combinations

import numpy as np
from hypothesis import strategies
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starcast.llm.workers import resolve_tokenizer_path

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "block",
        "shard",
        "slot",
        "digest",
        "length",
        "row",
        "place",
        "key",
        "count",
        "a",
        "b",
    ),
    *(
        "score",
        "margin",
        "start",
        "offset",
        "kept",
        "keep_id",
        "ticket",
        "n_docs",
        "lists",
        "list",
    ),
    *(
        "component_id",
        "prefix_counts",
        "piece_ids",
        "decoded",
        "token_ids",
        "query_id",
        "n_tokens",
    ),
    *(
        "part",
        "failed",
        "n",
        "good",
        "rows",
        "spots",
        "node",
        "piece",
        "n_rows",
        "first",
        "best",
    ),
    *(
        "word",
        "bit",
        "bits",
        "ratio",
        "group",
        "family",
        "options",
        "audit",
        "n_words",
        "counts",
    ),
)

EDGE_CASE_ROWS = [
    (-(2**62), "The first one, it's said,\n\nwas  lost <|endoftext|> twice."),
    (0, None),
    (1, ""),
    (2, " \t\r\n\x0b\x0c"),
    (3, "Café café 中文 \U0001f600 \x00 1234"),
    (4, "twice the same row"),
    (4, "twice the same row"),
    (5, "long " * 30_000 + "x" * 20_000),
    (None, "a row without an id"),
    (2**62, "."),
]

_TEXT_FRAGMENTS = (
    *"a b the ing E ' 's 're 'LL r e l . , ! - _ | 1 23 < <| |> </w> <s> <|endoftext|>".split(),
    *"é İ ß Σ ſ × ÷ з 한 中文 😀 ▁ Привет".split(),
    *(" ", " ", "  ", "\n", "\n", "\t", "\r\n", "\x00", "\x1c", "\x85", "\xa0"),
    *map(
        chr,
        (0x301, 0x323, 0x338, 0x1112, 0x1161, 0x11AB, 0x2028, 0x212B, 0x3000, 0xFE0F),
    ),
)
edge_case_texts = strategies.lists(
    strategies.sampled_from(_TEXT_FRAGMENTS), max_size=14
).map("".join)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns({name: F.lit("other") for name in CONFLICTING_COLUMNS})


def generate_text(
    rng: random.Random, n_words: int, syllables: str = "th er on an re he in ed nd"
) -> str:
    """Generate a text of ``n_words`` random words, each with one to four syllables."""
    choices = syllables.split()
    return " ".join(
        "".join(rng.choices(choices, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[bytes]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def extract_shingles(text: str | None, shingle_size: int = 5) -> frozenset:
    """Return the set of word shingles (n-grams) in a text."""
    words = split_words(text)
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    return frozenset(tuple(words[start : start + shingle_size]) for start in starts)


def find_similar_pairs(
    rows: Iterable[tuple], threshold_percent: int = 75, shingle_size: int = 5
) -> dict[tuple, float]:
    """Return the Jaccard similarity of each ID pair that meets the threshold, by brute force."""
    shingle_sets = sorted(
        {
            id_: extract_shingles(text, shingle_size)
            for id_, text in rows
            if id_ is not None
        }.items()
    )
    return {
        (a, b): len(shingles_a & shingles_b) / len(shingles_a | shingles_b)
        for (a, shingles_a), (b, shingles_b) in combinations(shingle_sets, 2)
        if shingles_a
        and 100 * len(shingles_a & shingles_b)
        >= threshold_percent * len(shingles_a | shingles_b)
    }


def find_component_roots(edges: Iterable[tuple]) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components: dict[int, set] = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@cache
def library_tokenizer(name: str) -> Tokenizer:
    """Load an unmodified tokenizer with the ``tokenizers`` library."""
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def encode_with_reference_tokenizer(name: str, text: str | None) -> list[int]:
    """Encode the full text to token IDs without adding special tokens."""
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(token_ids: bytes) -> list[int]:
    """Unpack a binary column value into a list of token IDs."""
    return np.frombuffer(token_ids, "<u4").tolist()
