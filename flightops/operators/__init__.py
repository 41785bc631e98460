"""Reusable relational operators built from Spark's own DataFrame operations."""
from flightops.operators.joins import bounded, broadcast_if_small, fits_broadcast
from flightops.operators.ranking import asc_nulls_last, best_per_group, top_k

__all__ = [
    "asc_nulls_last",
    "best_per_group",
    "bounded",
    "broadcast_if_small",
    "fits_broadcast",
    "top_k",
]
