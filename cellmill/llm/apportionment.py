"""Allocate a budget across sources, first as exact fractional targets, then as whole blocks."""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from fractions import Fraction


def allocate_capped_budget(
    budget: Fraction, weights: Sequence[Fraction], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate a budget by weight, redistributing any excess over a cap to the other sources."""
    targets = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    nonzero_indices = [index for index, weight in enumerate(weights) if weight]
    for index in sorted(
        nonzero_indices, key=lambda index: caps[index] / weights[index]
    ):
        targets[index] = min(
            Fraction(caps[index]), budget * weights[index] / remaining_weight
        )
        budget -= targets[index]
        remaining_weight -= weights[index]
    return targets


def allocate_sainte_lague(
    votes: Sequence[Fraction], seats: int, limits: Sequence[int]
) -> list[int]:
    """Apportion seats by the Sainte-Laguë method, subject to per-party limits.

    Each seat goes to the party with the highest quotient ``votes / (2 * allocated + 1)`` among
    those below their limit. Ties go to the lower index. Adding seats never reduces a party's
    allocation, so results for increasing seat counts can be subtracted to get increments.
    Runtime doesn't grow with the seat count: all but about one seat per party are guaranteed and
    are allocated up front.
    """
    total_votes = sum(votes)
    if not total_votes:
        return [0] * len(votes)
    seats_per_vote = max(0, seats - Fraction(len(votes), 2)) / total_votes
    allocated = [
        min(int(vote * seats_per_vote + Fraction(1, 2)), limit)
        for vote, limit in zip(votes, limits)
    ]

    def make_heap_entry(index: int) -> tuple[Fraction, int]:
        return -Fraction(votes[index]) / (2 * allocated[index] + 1), index

    heap = sorted(make_heap_entry(index) for index, vote in enumerate(votes) if vote)
    remaining_seats = seats - sum(allocated)
    while remaining_seats and heap:
        _, index = heapq.heappop(heap)
        if allocated[index] < limits[index]:
            allocated[index] += 1
            remaining_seats -= 1
            heapq.heappush(heap, make_heap_entry(index))
    return allocated
