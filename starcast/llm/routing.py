"""Distributed counting and lookup of hashed words or n-grams, without one row per key.

Each block sends its distinct keys once, in batched messages, to the shards that own them, and may
get a value back for each key. With very many shards, messages would shrink to single keys, so a
block addresses at most ``FAN_OUT`` key ranges. Intermediate aggregators merge the messages from a
group of blocks and repartition them into finer ranges. Every block, aggregator and shard then holds
about one block's worth of keys, and hot keys are partially aggregated along the way.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.blocks import BlockedRows
from starcast.llm.kernels import parcels
from starcast.llm.workers import Columns

FAN_OUT = 2048

# ``block`` is the ID of the sending block or aggregator, and ``team`` selects its next aggregator.
MESSAGE_SCHEMA = "block int, team int, shard int, keys binary, counts binary"
RESPONSE_SCHEMA = "block int, shard int, numbers binary"


@dataclass(frozen=True)
class Route:
    """A routing plan: the number of equal key ranges per hop. The last hop's ranges are the shards."""

    hops: tuple[int, ...]

    @classmethod
    def to(cls, min_shards: int) -> "Route":
        """Return the route with the fewest hops that reaches at least ``min_shards`` shards."""
        num_hops = 1
        while FAN_OUT**num_hops < min_shards:
            num_hops += 1
        radix = ceil(min_shards ** (1 / num_hops))
        return cls(tuple(radix ** (hop + 1) for hop in range(num_hops)))

    @property
    def shards(self) -> int:
        """The number of shards."""
        return self.hops[-1]

    def send(self, block: int, keys: np.ndarray) -> Columns:
        """Build the messages that carry a block's key counts. Runs inside a task."""
        return _build_messages(
            block, block, *np.unique(keys, return_counts=True), self.hops[0]
        )

    def inquire(self, block: int, keys: np.ndarray) -> Columns:
        """Build lookup messages like :meth:`send`, with zero counts that compress well in a shuffle."""
        unique_keys, counts = np.unique(keys, return_counts=True)
        return _build_messages(
            block, block, unique_keys, np.zeros_like(counts), self.hops[0]
        )

    def deliver(self, messages_df: DataFrame, num_blocks: int) -> BlockedRows:
        """Route the messages from ``num_blocks`` blocks to the last hop, grouped by ``station``.

        ``station`` is the aggregator ID. It equals the shard ID if there are no more blocks than
        shards. Otherwise each shard has several aggregators, with IDs equal modulo the shard count.
        """
        return self._stations(messages_df, num_blocks)[-1]

    def ask(
        self,
        messages_df: DataFrame,
        num_blocks: int,
        respond: Callable[[BlockedRows], DataFrame],
    ) -> DataFrame:
        """Deliver messages and route the last hop's :func:`build_responses` output back to the blocks."""
        *intermediate_stages, final_stage = self._stations(messages_df, num_blocks)
        responses_df = respond(final_stage)
        for stage in reversed(intermediate_stages):
            keyed_df = responses_df.withColumnRenamed("block", "station")
            responses_df = stage.apply_with(
                keyed_df, _forward_responses, RESPONSE_SCHEMA
            )
        return responses_df

    def _stations(self, messages_df: DataFrame, num_blocks: int) -> list[BlockedRows]:
        stages = []
        for hop, num_ranges in enumerate(self.hops):
            if hop:
                messages_df = stages[-1].apply(
                    _IntermediateAggregator(self.hops[hop - 1], num_ranges),
                    MESSAGE_SCHEMA,
                )
            num_groups = ceil(num_blocks / num_ranges)
            aggregator_id = F.col("team") % num_groups * num_ranges + F.col("shard")
            stages.append(
                BlockedRows(
                    messages_df.withColumn("station", aggregator_id),
                    "station",
                    num_groups * num_ranges,
                )
            )
        return stages


def merge_key_counts(received: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in the messages, in ascending order, and each key's total count."""
    keys = parcels.keys_in(received["keys"]).values
    return parcels.sum_by_key(keys, parcels.numbers_in(received["counts"]))[:2]


def build_responses(
    received: pa.Table, value_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> Columns:
    """Respond to each message. ``value_fn`` maps :func:`merge_key_counts` output to a value per key."""
    keys = parcels.keys_in(received["keys"])
    unique_keys, totals, inverse = parcels.sum_by_key(
        keys.values, parcels.numbers_in(received["counts"])
    )
    packed_values = parcels.pack_numbers_by_row(
        keys, value_fn(unique_keys, totals)[inverse]
    )
    return {
        "block": received["block"],
        "shard": received["shard"],
        "numbers": packed_values,
    }


def lookup_response_values(keys: np.ndarray, answers: pa.Table) -> np.ndarray:
    """Return the response value for each key that a block sent."""
    _, inverse = np.unique(keys, return_inverse=True)
    return _values_in_key_order(answers)[inverse].reshape(keys.shape)


@dataclass(frozen=True)
class _IntermediateAggregator:
    """Merges a group's messages for one key range, repartitioning from ``ranges`` to ``finer`` ranges."""

    ranges: int
    finer: int

    def __call__(self, aggregator_id: int, received: pa.Table) -> Columns:
        return _build_messages(
            aggregator_id,
            aggregator_id // self.ranges,
            *merge_key_counts(received),
            self.finer
        )


def _forward_responses(received: pa.Table, answers: pa.Table) -> Columns:
    return build_responses(received, lambda keys, totals: _values_in_key_order(answers))


def _values_in_key_order(answers: pa.Table) -> np.ndarray:
    return parcels.numbers_in(answers.sort_by("shard")["numbers"])


def _build_messages(
    block: int, team: int, keys: np.ndarray, counts: np.ndarray, num_ranges: int
) -> Columns:
    shard_ids, keys_by_shard = parcels.partition_by_shard(keys, num_ranges)
    return {
        "block": np.full(len(shard_ids), block),
        "team": np.full(len(shard_ids), team),
        "shard": shard_ids,
        "keys": [parcels.pack_keys(shard_keys) for shard_keys in keys_by_shard.rows()],
        "counts": parcels.pack_numbers_by_row(keys_by_shard, counts),
    }
