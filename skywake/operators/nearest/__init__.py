"""Exact k-nearest-neighbour search over other planes' events, at any density or distance."""

from skywake.operators.nearest.search import find_crowds, with_neighbours
from skywake.operators.nearest.spec import Search

__all__ = ["Search", "find_crowds", "with_neighbours"]
