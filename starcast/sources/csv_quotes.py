"""Record boundary detection for CSV files whose quoted fields may contain line breaks.

Whether a line starts inside quotes depends on everything before it in the file, which is why
Spark's ``multiLine`` option reads each file in a single task. However, there are only two states:
0 (outside quotes) and 1 (inside). Splits are scanned in parallel for both initial states, and the
same scan over one row per split then resolves the actual state. For background, see Ge et al.,
"Speculative Distributed CSV Data Parsing for Big Data Analytics", SIGMOD 2019.

State-dependent values are stored as two-element arrays indexed by state.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starcast.functions.csv import has_unclosed_quote, is_blank

SPLIT_KEYS = ("path", "offset")

_QUOTE_STATES = (0, 1)
_SCANNED_SCHEMA = (
    "path string, offset bigint, tick bigint, blank boolean, line_text string, leaves array<int>, "
    "enters array<int>, begun array<bigint>, is_last boolean, head string"
)


def quote_states(line: Column) -> Column:
    """Return a line's quote state transitions: its exit state for each possible entry state."""
    ends_quoted_from_inside = has_unclosed_quote(F.concat(F.lit('"'), line))
    transitions = F.array(has_unclosed_quote(line), ends_quoted_from_inside).cast(
        "array<int>"
    )
    return F.when(line.contains('"'), transitions).otherwise(F.lit(list(_QUOTE_STATES)))


def scan_lines(lines_df: DataFrame) -> DataFrame:
    """Apply the state transitions in ``leaves`` within each partition, without a shuffle.

    A split's lines must be contiguous and ordered by ``tick``, as they are when read. For each
    possible initial state of the split, this adds the line's entry state (``enters``) and a running
    count of record starts (``begun``). A line that starts inside quotes in both cases is merged
    into the previous line, so nearly all records come out complete.

    Splits are processed in chunks of at most one Arrow batch. The last row of each chunk is flagged
    ``is_last`` and carries the chunk's first non-blank line as ``head``.
    """

    # Nested so that they are pickled by value and executors don't need this package installed.
    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            split_changed = pc.or_(
                *(
                    pc.not_equal(batch[name][1:], batch[name][:-1])
                    for name in SPLIT_KEYS
                )
            )
            boundaries = (
                np.flatnonzero(split_changed.to_numpy(zero_copy_only=False)) + 1
            )
            yield from (
                batch[start:end]
                for start, end in pairwise([0, *boundaries, len(batch)])
            )

    def compute_exit_states(
        transitions: np.ndarray, initial_states: np.ndarray
    ) -> np.ndarray:
        from_outside, from_inside = transitions.T
        toggles = np.cumsum(from_outside > from_inside)
        last_reset = np.maximum.accumulate(
            np.where(from_outside == from_inside, np.arange(len(transitions)), -1)
        )
        base_states = np.where(
            last_reset[:, None] < 0,
            initial_states,
            (from_outside - toggles)[last_reset, None],
        )
        return ((base_states + toggles[:, None]) % 2).astype(np.int32)

    def to_pair_array(values: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.arange(0, values.size + 1, 2), values.ravel()
        )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_split = None
        for chunk in iter_chunks(batches):
            if (
                split_key := [chunk[name][0].as_py() for name in SPLIT_KEYS]
            ) != current_split:
                current_split = split_key
                states = np.array(_QUOTE_STATES, np.int32)
                previous_counts = 0
            line_texts = chunk["line_text"]
            blank_mask = chunk["blank"].to_numpy(zero_copy_only=False)
            transitions = chunk["leaves"].flatten().to_numpy().reshape(-1, 2)
            exit_states = compute_exit_states(transitions, states)
            entry_states = np.vstack([states, exit_states[:-1]])
            record_counts = previous_counts + np.cumsum(
                (entry_states == 0) & ~blank_mask[:, None], axis=0, dtype=np.int64
            )
            states = exit_states[-1]
            previous_counts = record_counts[-1]

            boundaries = np.flatnonzero(
                np.r_[True, ~entry_states[1:].all(axis=1), True]
            )
            first_idx, last_idx = boundaries[:-1], boundaries[1:] - 1
            is_last = last_idx == len(chunk) - 1
            head_idx = pa.array(
                np.full(len(first_idx), blank_mask.argmin()),
                mask=~is_last | blank_mask.all(),
            )
            line_groups = pa.ListArray.from_arrays(boundaries, line_texts)
            is_multiline = (last_idx > first_idx)[:, None]
            yield pa.RecordBatch.from_pydict(
                {
                    **{
                        name: chunk[name].take(first_idx)
                        for name in (*SPLIT_KEYS, "tick", "blank")
                    },
                    "line_text": pc.binary_join(
                        line_groups, pa.scalar("\n", line_texts.type)
                    ),
                    "leaves": to_pair_array(
                        np.where(
                            is_multiline, exit_states[last_idx], transitions[last_idx]
                        )
                    ),
                    "enters": to_pair_array(entry_states[first_idx]),
                    "begun": to_pair_array(record_counts[first_idx]),
                    "is_last": is_last,
                    "head": line_texts.take(head_idx),
                }
            )

    blank_flag = is_blank(F.rtrim("line_text", F.lit("\r"))).alias("blank")
    scanned_df = lines_df.select(
        *SPLIT_KEYS, "tick", blank_flag, "line_text", "leaves"
    ).mapInArrow(scan_partition, _SCANNED_SCHEMA)
    return scanned_df.withColumn(
        "head", F.rtrim(F.substring_index("head", "\n", 1), F.lit("\r"))
    )


def scan_splits(scanned_df: DataFrame) -> DataFrame:
    """Return each split's actual initial ``state``, record count (``starts``) and ``head`` line."""
    chunks_df = scanned_df.where("is_last")
    splits_df = chunks_df.groupBy(*SPLIT_KEYS).agg(
        F.expr("max_by(transform(enters, state -> leaves[state]), tick) AS leaves"),
        F.expr("max_by(begun, tick) AS begun"),
        F.expr("min_by(head, tick) FILTER (WHERE head IS NOT NULL) AS head"),
    )
    resolved_df = _with_entry_states(
        splits_df, Window.partitionBy("path").orderBy("offset")
    )
    return resolved_df.selectExpr(
        *SPLIT_KEYS, "enters[0] AS state", "begun[enters[0]] AS starts", "head"
    )


def _with_entry_states(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add entry states (``enters``) by composing the transitions (``leaves``) of preceding rows.

    Each row preserves the state, toggles it, or resets it to a fixed value. The entry state is thus
    the last reset value (or the initial state, if none) with all later toggles applied.
    """
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    toggles = F.count_if(F.expr("leaves[0] > leaves[1]")).over(preceding_rows)
    base_state = F.expr("if(leaves[0] = leaves[1], leaves[0] - swaps, NULL)")
    entry_states = [
        F.expr(f"int(pmod(coalesce(settled, {state}) + swaps, 2))")
        for state in _QUOTE_STATES
    ]
    return (
        df.withColumn("swaps", toggles)
        .withColumn(
            "settled", F.last(base_state, ignorenulls=True).over(preceding_rows)
        )
        .withColumn("enters", F.array(*entry_states))
        .drop("swaps", "settled")
    )
