"""Reusable relational building blocks shared by the analyses."""

from roadlens.operators.pairs import count_pairs
from roadlens.operators.ranking import (
    best_per_group,
    rank_slice,
    ranked_with_totals,
    ranking_order,
    top_k,
    top_n_per_group,
)
from roadlens.operators.strings import ordered_join

__all__ = [
    "best_per_group",
    "count_pairs",
    "ordered_join",
    "rank_slice",
    "ranked_with_totals",
    "ranking_order",
    "top_k",
    "top_n_per_group",
]
