"""Brute-force reference implementations of the distributed jobs."""

from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import permutations


def find_connected_components(edges: Iterable[tuple]) -> set[frozenset]:
    """Return the connected components of a graph."""
    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, frozenset([src])) | component_by_node.get(
            dst, {dst}
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def count_shared_events(deals: Iterable[dict]) -> dict[str, Counter]:
    """For each investor with co-investors, count the funding events shared with each of them."""
    investors_by_event = defaultdict(set)
    shared_counts = defaultdict(Counter)
    for deal in deals:
        *event_key, investor = (
            deal[name] for name in ("company_name", "round", "date", "investor")
        )
        if None not in (*event_key, investor):
            investors_by_event[tuple(event_key)].add(investor)
    for investors in investors_by_event.values():
        for investor_a, investor_b in permutations(investors, 2):
            shared_counts[investor_a][investor_b] += 1
    return dict(shared_counts)


def edit_distance(source: str, target: str) -> int:
    """Return the Levenshtein distance between two strings, measured in code points."""
    previous_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        row = [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                    previous_row[j] + (source_char != target_char),
                )
            )
        previous_row = row
    return previous_row[-1]
