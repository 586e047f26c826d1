"""Minimum-weight repair derivations (Knuth, "A Generalization of Dijkstra's Algorithm", 1977).

An item represents a span of a conversation that can be edited to move the grammar from one state to
another. Its weight is the edit cost, with ties broken by the audit trail. Axioms are single edits
or previously solved spans, and one inference rule with two antecedents combines them::

    [0, initial, middle, state]    [middle, state, end, target]
    -----------------------------------------------------------    costs added, audits concatenated
                     [0, initial, end, target]

The weight function is superior: its result is at least the first antecedent's weight and costs at
least as much as the second. It is also monotone: for two equal-cost derivations of an item, neither
audit trail is a prefix of the other, so appending to both preserves their order. An item is
therefore final the first time it is popped from the agenda.
"""

from collections import defaultdict
from collections.abc import Iterable
from heapq import heappop, heappush
from typing import NamedTuple


class Item(NamedTuple):
    """A weighted span. Items are ordered by weight."""

    cost: int
    audit: str
    start: int
    source: int
    end: int
    target: int


def find_min_weight_items(
    axioms: Iterable[Item], initial_state: int, end: int, goal_states: Iterable[int]
) -> list[Item]:
    """Return the minimum-weight item for each goal state reachable at position ``end``.

    The search starts in ``initial_state`` at position 0.
    """
    outgoing = defaultdict(list)
    for axiom in axioms:
        outgoing[axiom.start, axiom.source].append(axiom)
    goal_nodes = {(end, state) for state in goal_states}
    results = []
    visited = set()
    agenda = [Item(0, "", 0, initial_state, 0, initial_state)]
    while agenda and len(results) < len(goal_nodes):
        item = heappop(agenda)
        node = item.end, item.target
        if node in visited:
            continue
        visited.add(node)
        if node in goal_nodes:
            results.append(item)
        for axiom in outgoing[node]:
            if (axiom.end, axiom.target) not in visited:
                heappush(agenda, _combine_items(item, axiom))
    return results


def _combine_items(left: Item, right: Item) -> Item:
    weight = left.cost + right.cost, left.audit + right.audit
    return Item(*weight, left.start, left.source, right.end, right.target)
