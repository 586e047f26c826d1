"""Repair malformed conversations with a minimum-cost sequence of edits.

A conversation is the rows of ``turn``, ``role`` and ``text`` that share a ``conv_id``. It is
well formed if its role initials match ``(s?(ua)+)?``: either empty, or an optional system prompt
followed by user/assistant exchanges. Each row is assigned the first fault that applies, if any:

``blank``      contains only ASCII whitespace; must be deleted
``duplicate``  has the same role and text as an earlier row; must be deleted
``truncated``  its last non-whitespace character is not in ``.!?``; retaining it adds a penalty

The edits are Keep, Rerole (change the role), Delete and Insert (an empty row). Their initials form
the ``audit`` string, and cost ties are broken by the lexicographically smallest audit. Repairs are
found by agenda-based weighted deduction; see :mod:`starcast.llm.kernels.derivation`.

Long conversations are split into pieces, each solved in its own task for every pair of grammar
states. The solutions are merged recursively, serving as the axioms of the next level's deduction.

Rows are ordered by ``turn`` (nulls first), then role and text. A null role or text is treated as a
single space, and rows with a null ``conv_id`` form one conversation. Repeated rows are duplicates.
Texts are read in full, other columns are ignored, and empty input produces empty results.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from operator import eq

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcast.llm.kernels.derivation import Item, find_min_weight_items
from starcast.llm.steps import materialize_and_count
from starcast.llm.workers import make_column_udf
from starcast.operators.joins import Lookup, join_lookups
from starcast.operators.ordering import number_rows

PIECE_ROWS = 512
FAULTS = ("blank", "duplicate", "truncated")

# Grammar states and their transitions, keyed by role initial.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, DONE = range(5)
_TRANSITIONS = {
    START: {"s": AFTER_SYSTEM, "u": AFTER_USER},
    AFTER_SYSTEM: {"u": AFTER_USER},
    AFTER_USER: {"a": AFTER_ASSISTANT},
    AFTER_ASSISTANT: {"u": AFTER_USER},
}
_ACCEPTING_STATES = (START, AFTER_ASSISTANT)

_ROW_ORDER = ("turn", "role", "text")
_WHITE_SPACE = " \t\n\x0b\x0c\r"
_PIECE_KEYS = ("conv_id", "piece", "n_pieces")
_OPTIONS_SCHEMA = (
    "array<struct<audit: string, cost: bigint, source: bigint, target: bigint>>"
)


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit, plus the penalty for retaining a truncated row. Keep has no base cost."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if self.insert <= 0 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError(
                "no cost may be negative, and inserting must cost something"
            )

    def axioms(
        self, rows: Sequence[tuple[str, str | None]], closing: bool
    ) -> Iterator[Item]:
        """Yield candidate edits for (role initial, fault) rows, and for the end if ``closing``."""
        for pos, (initial, fault) in enumerate(rows):
            yield from self._insertions(pos)
            for state, transitions in _TRANSITIONS.items():
                yield Item(self.delete, "D", pos, state, pos + 1, state)
                if fault in (None, "truncated"):
                    penalty = self.truncated if fault else 0
                    yield Item(
                        self.rerole + penalty,
                        "R",
                        pos,
                        state,
                        pos + 1,
                        _next_turn_state(state),
                    )
                    if initial in transitions:
                        yield Item(
                            penalty, "K", pos, state, pos + 1, transitions[initial]
                        )
        if closing:
            yield from self._insertions(len(rows))
            yield from (
                Item(0, "", len(rows), state, len(rows), DONE)
                for state in _ACCEPTING_STATES
            )

    def _insertions(self, pos: int) -> Iterator[Item]:
        return (
            Item(self.insert, "I", pos, state, pos, _next_turn_state(state))
            for state in _TRANSITIONS
        )


@dataclass(frozen=True)
class ConversationRepair:
    """Materialized pieces of all conversations, each with its ``rows`` and ``chosen`` edits."""

    pieces: DataFrame

    @classmethod
    def of(
        cls,
        turns: DataFrame,
        costs: EditCosts = EditCosts(),
        piece_rows: int = PIECE_ROWS,
    ) -> "ConversationRepair":
        """Repair every conversation. ``piece_rows`` affects only partitioning, not the result."""
        if piece_rows < 2:
            raise ValueError("a piece must have room for two rows")
        pattern = F.expr(
            "transform(rows, r -> array(left(make_valid_utf8(r.role), 1), r.fault))"
        )
        options = _compute_options_column(
            turns.sparkSession, partial(_solve_rows, costs), pattern
        )
        pieces = _split_into_pieces(turns, piece_rows).withColumn("options", options)
        return cls(_choose_best_options(pieces, piece_rows))

    def messages(self) -> DataFrame:
        """Return ``conv_id``, 0-based ``piece``, ``n_pieces`` and the repaired ``messages``.

        Messages are in order. Each has a ``role``, a ``text``, the ``edit`` that produced it and
        its original ``turn``.
        """
        # Group each row's edit with the insertions preceding it. The last group may have no row.
        edit_groups_sql = "regexp_extract_all(chosen.audit, 'I*[KRD]|I+', 0)"
        edited_rows_sql = f"""flatten(zip_with(rows, {edit_groups_sql}, (row, edits) -> transform(
            array_remove(split(edits, ''), 'D'),
            edit -> struct(edit AS edit, if(edit = 'I', NULL, row) AS row))))"""
        edited = self.pieces.withColumn("edited", F.expr(edited_rows_sql))
        # Roles alternate, so infer each role by counting back from the piece's final state.
        is_user_sql = f"(size(edited) - at + int(chosen.target = {AFTER_USER})) % 2 = 0"
        messages_sql = f"""transform(edited, (it, at) -> struct(
            if(it.edit = 'K', it.row.role, if({is_user_sql}, 'user', 'assistant')) AS role,
            coalesce(it.row.text, '') AS text, it.edit AS edit, it.row.turn AS turn))"""
        return edited.select(*_PIECE_KEYS, F.expr(messages_sql).alias("messages"))

    def turns(self) -> DataFrame:
        """Return repaired rows: ``conv_id``, 0-based ``turn``, ``role``, ``text`` and ``edit``."""
        pieces = self.messages()
        piece_window = Window.partitionBy("conv_id").orderBy("piece")
        sizes = pieces.where("n_pieces > 1").selectExpr(
            "conv_id", "piece", "size(messages) AS n"
        )
        offsets = sizes.withColumn("n", F.sum("n").over(piece_window) - F.col("n"))
        exploded = join_lookups(pieces, Lookup.of(offsets, _PIECE_KEYS[:2])).select(
            "*", F.posexplode("messages")
        )
        turn = (F.zeroifnull("n") + F.col("pos")).alias("turn")
        return exploded.select("conv_id", turn, "col.role", "col.text", "col.edit")

    def report(self) -> DataFrame:
        """Return issue counts and the repair's ``cost`` and ``audit`` for each ``conv_id``.

        ``gaps`` counts missing turn numbers between the first and last, ``illegal`` counts invalid
        role transitions between adjacent rows, and each fault column counts rows with that fault.
        Only per-piece summaries are collected, not the conversation text.
        """
        initials = F.expr("transform(rows, row -> left(row.role, 1))")
        turn_numbers = F.array_distinct(F.array_compact("rows.turn"))
        array_cols = {"initials": initials, "numbers": turn_numbers}
        piece_summary = F.struct(
            "piece",
            "chosen.audit",
            *(
                F.try_element_at(name, F.lit(1)).alias(f"first_{name}")
                for name in array_cols
            ),
            *(
                F.try_element_at(name, F.lit(-1)).alias(f"last_{name}")
                for name in array_cols
            ),
        )
        conv_stats = (
            self.pieces.withColumns(array_cols)
            .groupBy("conv_id")
            .agg(
                F.sort_array(F.collect_list(piece_summary)).alias("outlines"),
                F.max(F.array_max("numbers")).cast("decimal(20, 0)").alias("last"),
                F.min(F.array_min("numbers")).alias("first"),
                F.sum(F.size("numbers")).alias("n_numbers"),
                *(
                    F.sum(_count_occurrences(name, "rows.fault")).alias(name)
                    for name in FAULTS
                ),
                F.sum(
                    _count_adjacent_matches(
                        "initials", "initials", _is_invalid_transition
                    )
                ).alias("illegal"),
                F.sum("chosen.cost").alias("cost"),
            )
        )
        double_counted = _count_adjacent_matches(
            "outlines.last_numbers", "outlines.first_numbers", eq
        )
        boundary_violations = _count_adjacent_matches(
            "outlines.last_initials", "outlines.first_initials", _is_invalid_transition
        )
        gaps = F.expr("last - first + 1 - n_numbers") + double_counted
        return conv_stats.select(
            "conv_id",
            F.zeroifnull(gaps).try_cast("long").alias("gaps"),
            *FAULTS,
            (F.col("illegal") + boundary_violations).alias("illegal"),
            "cost",
            F.array_join("outlines.audit", "").alias("audit"),
        )


def _split_into_pieces(turns: DataFrame, piece_rows: int) -> DataFrame:
    """Split conversations into pieces, each with its ordered ``rows`` and their faults."""
    string_cols = [
        F.coalesce(F.col(name).cast("string"), F.lit(" ")) for name in _ROW_ORDER[1:]
    ]
    rows = turns.select("conv_id", F.col("turn").cast("long"), *string_cols).toDF(
        "conv_id", *_ROW_ORDER
    )
    sizes = rows.groupBy("conv_id").agg(F.count("*").alias("n_rows"))
    long_conversations = Lookup.of(
        sizes.where(F.col("n_rows") > piece_rows), ["conv_id"]
    )
    with_sizes = join_lookups(rows, long_conversations)

    pieces = _group_piece_rows(
        _index_rows_by_window(with_sizes.where("n_rows IS NULL"))
    )
    if long_conversations.size:
        pieces = pieces.union(
            _group_piece_rows(
                _index_rows_by_sort(with_sizes.where("n_rows > 0"), piece_rows)
            )
        )
    return pieces


def _index_rows_by_window(rows: DataFrame) -> DataFrame:
    """Index single-piece conversations using window functions.

    ``place`` is the row number, and ``first`` is the lowest ``place`` with the same role and text.
    """
    position = F.row_number().over(Window.partitionBy("conv_id").orderBy(*_ROW_ORDER))
    first_position = F.min("place").over(Window.partitionBy("conv_id", "role", "text"))
    indexed = rows.withColumn("place", position)
    return indexed.withColumns(
        {"first": first_position, "piece": F.lit(0), "n_pieces": F.lit(1)}
    )


def _index_rows_by_sort(rows: DataFrame, piece_rows: int) -> DataFrame:
    """Index long conversations with a distributed sort, so no task holds an entire conversation.

    Salting spreads even identical rows across partitions.
    """
    salted = rows.withColumn("task", F.spark_partition_id())
    indexed = number_rows(salted, ["conv_id", *_ROW_ORDER, "task"], "place").withColumn(
        "content", F.unhex(F.sha2(F.concat(F.sha2("role", 256), "text"), 256))
    )
    dedup_keys = ["conv_id", "content"]
    occurrences = indexed.groupBy(*dedup_keys).agg(
        F.min("place").alias("first"), F.count("*").alias("n")
    )
    duplicates = Lookup.of(occurrences.where("n > 1").drop("n"), dedup_keys)
    offsets = Lookup.of(
        indexed.groupBy("conv_id").agg(F.min("place").alias("start")), ["conv_id"]
    )
    piece = F.expr(f"(place - start) div {piece_rows}")
    n_pieces = F.expr(f"(n_rows - 1) div {piece_rows} + 1")
    return join_lookups(indexed, duplicates, offsets).withColumns(
        {"piece": piece, "n_pieces": n_pieces}
    )


def _group_piece_rows(indexed: DataFrame) -> DataFrame:
    last_char = F.right(F.rtrim("text", F.lit(_WHITE_SPACE)), F.lit(1))
    conditions = (
        last_char == "",
        F.col("place") > F.col("first"),
        ~last_char.isin(*".!?"),
    )
    fault = F.coalesce(*map(F.when, conditions, FAULTS)).alias("fault")
    rows = F.sort_array(F.collect_list(F.struct("place", *_ROW_ORDER, fault)))
    return indexed.groupBy(*_PIECE_KEYS).agg(rows.alias("rows"))


def _choose_best_options(pieces: DataFrame, fan_in: int) -> DataFrame:
    """Replace each piece's ``options`` with the ``chosen`` one.

    Groups of pieces become the pieces of the next level, where each option is encoded as one letter
    by rank. The encoding preserves order, so the smallest audit at that level is also the smallest
    at this one, and its letters identify the chosen options.
    """
    pieces, n_unresolved = materialize_and_count(pieces, "n_pieces > 1")
    if not n_unresolved:
        return pieces.withColumn("chosen", F.col("options")[0]).drop("options")

    parent_keys = F.expr(f"piece div {fan_in} AS group"), F.expr(
        f"(n_pieces - 1) div {fan_in} + 1"
    )
    steps = F.sort_array(F.collect_list(F.struct("piece", "moves")))["moves"]
    transitions = F.transform("options", lambda option: option.dropFields("audit"))
    unresolved = pieces.where("n_pieces > 1").withColumn("moves", transitions)
    groups = (
        unresolved.groupBy("conv_id", *parent_keys)
        .agg(steps)
        .toDF(*_PIECE_KEYS, "steps")
    )
    options = _compute_options_column(
        pieces.sparkSession, _solve_pieces, F.col("steps")
    ).alias("options")
    resolved = _choose_best_options(groups.select(*_PIECE_KEYS, options), fan_in)

    encoded_ranks = resolved.select("*", F.posexplode(F.split("chosen.audit", "")))
    ranks = encoded_ranks.selectExpr(
        "conv_id", f"piece * {fan_in} + pos piece", "ascii(col) - 65 rank"
    )
    with_ranks = join_lookups(
        unresolved.drop("moves"), Lookup.of(ranks, _PIECE_KEYS[:2])
    )
    all_pieces = (
        pieces.where("n_pieces = 1")
        .withColumn("rank", F.lit(0))
        .unionByName(with_ranks)
    )
    return all_pieces.withColumn("chosen", F.expr("options[rank]")).drop(
        "options", "rank"
    )


def _solve_rows(
    costs: EditCosts, steps: list[list], is_first: bool, is_last: bool
) -> list[dict]:
    return _solve_pattern(costs, tuple(map(tuple, steps)), is_first, is_last)


@lru_cache(maxsize=1024)
def _solve_pattern(
    costs: EditCosts, rows: tuple, is_first: bool, is_last: bool
) -> list[dict]:
    """Solve one role/fault pattern. Cached because most conversations share a few patterns."""
    return _get_best_options(
        list(costs.axioms(rows, is_last)), len(rows), is_first, is_last
    )


def _solve_pieces(steps: list[list[dict]], is_first: bool, is_last: bool) -> list[dict]:
    axioms = [
        Item(
            option["cost"],
            chr(65 + rank),
            pos,
            option["source"],
            pos + 1,
            option["target"],
        )
        for pos, options in enumerate(steps)
        for rank, option in enumerate(options)
    ]
    return _get_best_options(axioms, len(steps), is_first, is_last)


def _get_best_options(
    axioms: list[Item], end: int, is_first: bool, is_last: bool
) -> list[dict]:
    """Return the minimum-cost option for each allowed start/end state pair, sorted by audit."""
    sources = [START] if is_first else _TRANSITIONS
    goals = [DONE] if is_last else _TRANSITIONS
    items = [
        item
        for source in sources
        for item in find_min_weight_items(axioms, source, end, goals)
    ]
    options = sorted(
        (item.audit, item.cost, item.source, item.target) for item in items
    )
    return [
        dict(zip(("audit", "cost", "source", "target"), option)) for option in options
    ]


def _compute_options_column(
    spark: SparkSession, solve: Callable[..., list[dict]], steps: Column
) -> Column:
    """Compute each piece's options with a UDF that calls ``solve(steps, is_first, is_last)``.

    No message text is sent to the Python workers.
    """

    def solve_batch(problems: pa.Array) -> pa.Array:
        return pa.array([solve(**problem) for problem in problems.to_pylist()])

    boundary_flags = F.expr("piece = 0 AS is_first"), F.expr(
        "piece = n_pieces - 1 AS is_last"
    )
    return make_column_udf(spark, lambda: solve_batch, _OPTIONS_SCHEMA)(
        F.struct(steps.alias("steps"), *boundary_flags)
    )


def _next_turn_state(state: int) -> int:
    """Return the state after the next user or assistant turn, whichever is allowed."""
    return AFTER_ASSISTANT if state == AFTER_USER else AFTER_USER


def _count_occurrences(value: str, array_col: str) -> Column:
    return F.size(F.filter(array_col, lambda x: x == value))


def _count_adjacent_matches(
    left_col: str, right_col: str, predicate: Callable[[Column, Column], Column]
) -> Column:
    """Count array indices ``i > 0`` where ``predicate(left_col[i - 1], right_col[i])`` is true."""
    return F.size(
        F.filter(right_col, lambda x, i: (i > 0) & predicate(F.get(left_col, i - 1), x))
    )


def _is_invalid_transition(earlier: Column, later: Column) -> Column:
    return ~F.concat(earlier, later).isin("su", "ua", "au")
