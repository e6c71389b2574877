"""Table operators the engine builds on: dedup, exact ordering, sequences, graph, clustering."""

from .dedup import keep_first_per_key
from .nearby import in_own_cell, in_reached_cells
from .ordering import grouped_running_total, nearest_rank_quantiles, with_row_number
from .scalar import with_scalar
from .sequences import running_count, running_totals, with_last_known, with_previous

__all__ = [
    "grouped_running_total",
    "in_own_cell",
    "in_reached_cells",
    "keep_first_per_key",
    "nearest_rank_quantiles",
    "running_count",
    "running_totals",
    "with_last_known",
    "with_previous",
    "with_row_number",
    "with_scalar",
]
