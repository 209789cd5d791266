"""Fixed-bucket histograms that can be merged across services and time windows."""

from collections.abc import Sequence

from hearthmark.functions.sql import number

# Inclusive upper edges. Each histogram also has an overflow bucket for values above its last edge.
HTTP_MS_EDGES = (5, 10, 25, 50, 100, 250, 500, 1000, 2500, 5000)
INFERENCE_MS_EDGES = (1, 5, 10, 25, 50, 100, 250, 500)
PRICE_USD_EDGES = (
    50_000,
    100_000,
    150_000,
    200_000,
    250_000,
    300_000,
    400_000,
    500_000,
    750_000,
    1_000_000,
)


def bucket_index(
    value: str, edges: Sequence[float], *, upper_inclusive: bool = True
) -> str:
    """Return the zero-based bucket index of a value, given ascending ``edges``."""
    comparison = "<=" if upper_inclusive else "<"
    branches = " ".join(
        f"WHEN {value} {comparison} {number(edge)} THEN {index}"
        for index, edge in enumerate(edges)
    )
    return f"CASE {branches} WHEN {value} IS NOT NULL THEN {len(edges)} END"


def bucket_quantile(
    quantile: float,
    edges: Sequence[float],
    cumulative_counts: Sequence[str],
    total: str,
) -> str:
    """Estimate a quantile from the counts at or below each edge, interpolating linearly within a bucket."""
    rank = f"{number(quantile)} * {total}"
    branches = " ".join(
        f"WHEN {cum_high} >= {rank} THEN {low} + {high - low} * ({rank} - {cum_low}) / ({cum_high} - {cum_low})"
        for low, high, cum_low, cum_high in zip(
            (0, *edges), edges, ("0", *cumulative_counts), cumulative_counts
        )
    )
    return f"CASE {branches} ELSE {number(edges[-1])} END"
