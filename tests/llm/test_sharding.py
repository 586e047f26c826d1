"""Tests for shard lookup table balance and stability, and for assigning rows to shards."""

import hashlib
from collections import Counter

import pytest
from xxhash import xxh64_digest

from starcast.llm.sharding import ShardTable, assign_shards, write_shards
from tests.support import assert_same_rows, get_physical_plan


def test_small_table_matches_hand_computed_assignment(monkeypatch):
    preferences = {
        0: [3, 0, 4, 1, 5, 2, 6],
        1: [0, 2, 4, 6, 1, 3, 5],
        2: [3, 4, 5, 6, 0, 1, 2],
    }
    monkeypatch.setattr(
        "starcast.llm.sharding._preferences", lambda shard, _: iter(preferences[shard])
    )
    # Slots are assigned to shards round-robin: 3, 0 and 4, then 1, 2 and 5, and finally 6.
    assert ShardTable.fill(preferences, slots=7).owners == (1, 0, 1, 0, 2, 2, 0)


def test_slot_and_row_assignments_match_reference_implementation(spark):
    preferences, owners = {}, {}
    for shard in 3, 5, 8, 40:
        digest = hashlib.sha256(b"%d" % shard).hexdigest()
        start, stride = int(digest[:16], 16), int(digest[16:32], 16) % 100 + 1
        preferences[shard] = [(start + step * stride) % 101 for step in range(101)]
    for shard in [*preferences] * 26:
        owners |= {
            slot: shard
            for slot in [i for i in preferences[shard] if i not in owners][:1]
        }
    table = ShardTable.fill([40, 8, 3, 5], slots=101)
    assert dict(enumerate(table.owners)) == owners

    key_bytes = {
        key: key.to_bytes(8, "little", signed=True) for key in range(-500, 500)
    }
    slots = {
        key: int.from_bytes(xxh64_digest(key_bytes[key], 42), signed=True) % 101
        for key in key_bytes
    }
    expected = [(key, slot, owners[slot]) for key, slot in slots.items()]
    assert_same_rows(assign_shards(spark.range(-500, 500), table, key="id"), expected)


def test_slot_counts_per_shard_differ_by_at_most_one():
    slot_counts = Counter(ShardTable.fill(range(64)).owners)
    assert sorted(slot_counts) == list(range(64))
    assert set(slot_counts.values()) == {1024, 1025}


def test_removing_shard_reassigns_few_other_slots():
    before = ShardTable.fill(range(20))
    after = ShardTable.fill(set(range(20)) - {7})
    num_reassigned = sum(
        old not in (new, 7) for old, new in zip(before.owners, after.owners)
    )
    assert num_reassigned < 0.01 * len(before.owners)


@pytest.mark.parametrize(
    ("shards", "slots"), [(0, 7), (3, 9), (8, 7), (1, 1), (3, 2**31 - 1)]
)
def test_rejects_invalid_shard_or_slot_counts(shards, slots):
    with pytest.raises(ValueError, match="prime"):
        ShardTable.fill(range(shards), slots)


def test_shard_assignment_is_balanced_and_uses_broadcast_join(spark):
    table = ShardTable.fill(range(8), slots=1009)
    sharded_df = assign_shards(spark.range(40_000), table, key="id")
    plan = get_physical_plan(sharded_df)
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan and "Python" not in plan
    rows_per_slot = sharded_df.groupBy("slot", "shard").count().collect()
    assert all(table.owners[slot] == shard for slot, shard, _ in rows_per_slot)
    shard_sizes = [
        sum(count for _, owner, count in rows_per_slot if owner == shard)
        for shard in range(8)
    ]
    assert 4700 < min(shard_sizes) <= max(shard_sizes) < 5300


def test_write_shards_preserves_all_rows(documents, tmp_path, odd_rows):
    docs_df = documents(odd_rows)
    table = ShardTable.fill([3, 5, 8], slots=13)
    written_df = write_shards(docs_df, str(tmp_path / "shards"), table)
    assert_same_rows(written_df, assign_shards(docs_df.repartition(3), table).collect())
    assert_same_rows(
        written_df.where("shard IN (3, 5, 8)").select("doc_id", "text"), odd_rows
    )
