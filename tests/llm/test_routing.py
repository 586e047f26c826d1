"""Tests for routing keys to shards and returning responses, with bounded message and group sizes."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, strategies
from pyspark.sql import functions as F

from starcast.llm.blocks import assign_blocks, estimate_text_bytes
from starcast.llm.kernels.parcels import (
    pack_keys,
    truncate_keys,
    unpack_keys,
    unpack_numbers,
)
from starcast.llm.kernels.ragged import Ragged
from starcast.llm.kernels.words import tokenize_and_hash
from starcast.llm.routing import (
    RESPONSE_SCHEMA,
    FAN_OUT,
    MESSAGE_SCHEMA,
    Route,
    lookup_response_values,
    build_responses,
)
from tests.llm.support import generate_text
from tests.support import assert_same_rows, get_physical_plan


@pytest.mark.parametrize(
    ("shards", "hops"), [(1, 1), (FAN_OUT, 1), (13_000, 2), (25_000_000, 3)]
)
def test_route_bounds_hop_count_and_shard_overhead(shards, hops):
    route = Route.to(shards)
    assert len(route.hops) == hops
    assert route.hops[0] <= FAN_OUT
    assert shards <= route.shards < 1.05 * shards


@given(strategies.sets(strategies.integers(0, 2**64 - 1)).map(sorted))
def test_pack_unpack_keys_round_trip(keys):
    assert unpack_keys(pack_keys(np.array(keys, np.uint64))).tolist() == keys


@pytest.mark.parametrize(
    ("bits", "bytes_per_key"), [(32, 2), (33, 3), (40, 3), (64, 6), (700, 6)]
)
def test_truncating_keys_reduces_payload_size(bits, bytes_per_key):
    shard_keys = np.random.default_rng(1).integers(
        2**63, 2**63 + 2**56, 5000, np.uint64
    )
    payload = pack_keys(np.sort(truncate_keys(shard_keys, bits)))
    assert len(payload) == pytest.approx(5000 * bytes_per_key, abs=8)


def test_each_block_receives_global_word_counts(documents, output, through_relays):
    rows = [
        (n, f"everywhere {generate_text(random.Random(n), 50)}") for n in range(200)
    ]
    docs_df = output.table("documents").replace(documents(rows))
    blocks = assign_blocks(docs_df, estimate_text_bytes(docs_df), block_bytes=3000)
    route = Route.to(blocks.count)
    assert route.hops == (3, 9, 27)

    def send_word_counts(block_id, block_docs):
        return route.send(block_id, tokenize_and_hash(block_docs["text"]).values)

    def aggregate_counts(shards):
        return shards.apply(
            lambda _, messages: build_responses(messages, lambda keys, totals: totals),
            RESPONSE_SCHEMA,
        )

    def lookup_totals(block_docs, responses):
        words = tokenize_and_hash(block_docs["text"])
        totals = Ragged(lookup_response_values(words.values, responses), words.offsets)
        return {"doc_id": block_docs["doc_id"], "totals": totals.to_lists()}

    messages_df = blocks.apply(send_word_counts, MESSAGE_SCHEMA)
    responses = route.ask(messages_df, blocks.count, aggregate_counts)
    actual_df = blocks.apply_with(
        responses, lookup_totals, "doc_id bigint, totals array<bigint>"
    )
    counts = Counter(word for _, text in rows for word in text.split())
    assert_same_rows(
        actual_df,
        [(id_, [counts[word] for word in text.split()]) for id_, text in rows],
    )

    # Expect one shuffle for the documents, plus one per hop in each direction.
    assert (
        get_physical_plan(actual_df).partition("Initial Plan")[0].count("- Exchange ")
        == 7
    )
    message_counts_df = (
        route.deliver(messages_df, blocks.count).rows.groupBy("station").count()
    )
    assert message_counts_df.agg(F.max("count")).first()[0] <= 3


def test_lookup_request_sends_same_keys_with_zero_counts():
    route = Route.to(4)
    keys = np.array([1, 2**63, 1, 2**64 - 1, 2**63, 1], np.uint64)
    count_messages = route.send(0, keys)
    lookup_messages = route.inquire(0, keys)
    assert lookup_messages["keys"] == count_messages["keys"]
    assert [
        unpack_numbers(payload).tolist() for payload in count_messages["counts"]
    ] == [[3], [2], [1]]
    assert [
        unpack_numbers(payload).tolist() for payload in lookup_messages["counts"]
    ] == [[0], [0], [0]]
