"""Test conversation repair against a brute-force edit search. All chat turns are synthetic."""

import random
import re
from collections import Counter, defaultdict
from itertools import pairwise, product

import pytest

from starcast.llm.conversation_repair import DONE, START, ConversationRepair, EditCosts
from starcast.llm.kernels.derivation import find_min_weight_items
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SPEAKERS = ("user", "assistant")


def detect_faults(rows):
    for i, (role, text) in enumerate(rows):
        stripped = re.sub(r"[\x20\x09-\x0D]", "", text)
        if not stripped:
            yield "blank"
        elif (role, text) in rows[:i]:
            yield "duplicate"
        else:
            yield None if stripped[-1] in ".!?" else "truncated"


def enumerate_edits(row, fault, costs):
    yield costs.delete, "D", []
    if fault in (None, "truncated"):
        penalty = costs.truncated if fault else 0
        yield penalty, "K", [row]
        yield from (
            (costs.rerole + penalty, "R", [(role, row[1])]) for role in SPEAKERS
        )


def find_min_cost_repair(rows, faults, costs=EditCosts(), exhaustive=False):
    """Return the cheapest (cost, audit, rows), pruning dominated prefixes unless exhaustive."""
    insertions = [
        (costs.insert * count, "I" * count, [(role, "") for role in roles])
        for count in range(3)
        for roles in product(SPEAKERS, repeat=count)
    ]

    def encode_roles(repair):
        return "".join(role[:1] or "?" for role, _ in repair[2])

    def extend_repairs(repairs, edits):
        candidates = (
            tuple(map(lambda a, b: a + b, *pair)) for pair in product(repairs, edits)
        )
        return [
            repair
            for repair in candidates
            if re.fullmatch("s?(ua)*u?", encode_roles(repair))
        ]

    repairs = [(0, "", [])]
    for row, fault in zip(rows, faults):
        repairs = extend_repairs(
            extend_repairs(repairs, insertions), enumerate_edits(row, fault, costs)
        )
        if not exhaustive:
            repairs = {
                encode_roles(repair)[-1:]: repair
                for repair in sorted(repairs, reverse=True)
            }.values()
    final_repairs = extend_repairs(repairs, insertions)
    return min(
        repair
        for repair in final_repairs
        if re.fullmatch("(s?(ua)+)?", encode_roles(repair))
    )


def expected_repairs(input_rows):
    """Yield the expected report row and repaired rows for each conversation."""
    conversations = defaultdict(list)
    for conv_id, turn, *fields in input_rows:
        filled = (" " if field is None else field for field in fields)
        conversations[conv_id].append((turn is not None, turn or 0, *filled))
    for conv_id, turns in conversations.items():
        rows, turn_numbers = [row[2:] for row in sorted(turns)], {
            row[1] for row in turns if row[0]
        }
        faults = list(detect_faults(rows))
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        invalid_transitions = sum(
            a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in pairwise(rows)
        )
        fault_counts = map(
            Counter(faults).__getitem__, ("blank", "duplicate", "truncated")
        )
        cost, audit, repaired = find_min_cost_repair(rows, faults)
        yield (conv_id, gaps, *fault_counts, invalid_transitions, cost, audit), repaired


def generate_edge_case_conversations(seed=1):
    rng, rows = random.Random(seed), []
    roles = [*SPEAKERS * 5, "system", "system", "tool", "User", "agent", "", "😀", None]
    texts = [
        None,
        "",
        " \t\n",
        "Yes.",
        "Yes.",
        "Cut",
        "Why?\n",
        "\xa0",
        "Wait. And",
        "é!",
    ]
    for conv_id in [None, -5, *range(60)]:
        length = 150 if conv_id == 7 else rng.choice([1, 2, 3, 4, 6, 9, 10, 28])
        for turn in range(length):
            turn_number = rng.choice([turn] * 6 + [None, turn // 2, turn * 3, -turn])
            role = SPEAKERS[turn % 2] if rng.random() < 0.5 else rng.choice(roles)
            text = rng.choice([*texts, *[f"{turn}.", f"{turn}.", f"{turn},"] * 8])
            rows += [(conv_id, turn_number, role, text)] * rng.choice([1] * 9 + [2])
    rows += [
        (100, None, "user", "long " * 100_000 + "."),
        *[(101, 4, "user", "Again.")] * 40,
    ]
    return rng.sample(rows, len(rows))


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(5, 9, 1, 0), EditCosts(0, 2, 2, 2)]
)
def test_agenda_search_matches_exhaustive_search(costs):
    turn_types = [*product("suax", [None, "truncated"]), ("u", "blank")]
    for turns in (
        turns for length in range(4) for turns in product(turn_types, repeat=length)
    ):
        rows = [(initial, "text") for initial, _ in turns]
        faults = [fault for _, fault in turns]
        (goal,) = find_min_weight_items(
            costs.axioms(turns, closing=True), START, len(turns), [DONE]
        )
        assert (
            goal[:2] == find_min_cost_repair(rows, faults, costs, exhaustive=True)[:2]
        )


def test_repairs_example_conversation(frame):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 1, "user", "Hello?"),
        (1, 2, "user", "Hi!"),
        (1, 5, "user", " \n"),
        (1, 6, "user", "And one more"),
        (1, 7, "assistant", "Go on."),
        (1, 8, "user", "Thanks."),
    ]
    repair = ConversationRepair.of(frame(rows, SCHEMA))
    assert_same_rows(repair.report(), [(1, 2, 1, 1, 1, 4, 17, "KKDRDKKKI")])
    expected = [
        (0, "system", "Be brief.", "K"),
        (1, "user", "Hello?", "K"),
        (2, "assistant", "Hi!", "R"),
        (3, "user", "And one more", "K"),
        (4, "assistant", "Go on.", "K"),
        (5, "user", "Thanks.", "K"),
        (6, "assistant", "", "I"),
    ]
    assert_same_rows(repair.turns().drop("conv_id"), expected)


@pytest.mark.parametrize("piece_rows", [512, 9, 3])
def test_repair_is_independent_of_chunk_size(frame, request, piece_rows):
    if piece_rows == 9:
        request.getfixturevalue("many_tasks")
    input_rows = generate_edge_case_conversations()
    turns_df = with_conflicting_columns(frame(input_rows, SCHEMA))
    repair = ConversationRepair.of(turns_df, piece_rows=piece_rows)
    expected = expected_repairs(input_rows)
    reports, repaired = zip(*expected)
    assert_same_rows(repair.report(), reports)
    expected_turns = [
        (report[0], turn, *row)
        for report, rows in zip(reports, repaired)
        for turn, row in enumerate(rows)
    ]
    assert_same_rows(repair.turns().drop("edit"), expected_turns)
    assert repair.pieces.where(f"size(rows) > {piece_rows}").isEmpty()


def test_empty_input_returns_empty_results(frame):
    repair = ConversationRepair.of(frame([], SCHEMA))
    assert repair.report().collect() == repair.turns().collect() == []


def test_rejects_costs_that_break_agenda_ordering():
    for invalid_costs in {"insert": 0}, {"delete": -1}:
        with pytest.raises(ValueError, match="cost"):
            EditCosts(**invalid_costs)
