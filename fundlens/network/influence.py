"""Weighted PageRank of investors, with a guaranteed relative error bound.

The graph is undirected, so the iteration matrix has real eigenvalues and Chebyshev acceleration
applies (Golub and Varga, 1961): the error shrinks by a factor of 0.56 per step instead of 0.85.

Each node's state holds its ``strength`` (weighted degree), the ``current`` and ``previous``
accelerated estimates, and the ``score`` from a plain PageRank update of the previous estimates.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.network.graph import CoInvestmentGraph, Gather
from fundlens.sources.scratch import materialise_with_metrics

_STEPS_PER_CHECK = 5
_MAX_CHECKS = 100


def pagerank(
    graph: CoInvestmentGraph, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return ``partners`` and ``score`` per linked ``investor``, to a relative ``tolerance``."""
    with graph.messaging() as gather:
        ones = graph.investors.select("node", F.lit(1.0).alias("value"))
        strengths = gather(ones, _weighted_sum()).toDF("node", "strength")
        scores = _solve_pagerank(
            gather, strengths.filter(F.col("strength") > 0), damping, tolerance
        )
    return graph.named(graph.partner_counts().join(scores, "node"), investor="node")


def _solve_pagerank(
    gather: Gather, strengths: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    strength = F.col("strength")
    score = F.col("score")
    state, stats = materialise_with_metrics(
        strengths, nodes=F.count(strength), total=F.sum(strength)
    )
    if stats["nodes"] == 0:
        return state.toDF("node", "score")
    teleport = (1 - damping) / stats["nodes"]
    per_strength = (1 - damping) / stats["total"]
    initial_score = teleport + damping * strength / stats["total"]
    state = state.withColumns({"current": initial_score, "previous": initial_score})

    # A residual of ``teleport`` at every node would change each score by 100%, and a residual of
    # ``per_strength * strength`` would change it by the node's share of the total strength. So the
    # maximum residual, normalised by the sum of the two, bounds the relative error of every score.
    residual = F.abs(score - F.col("previous")) / (teleport + per_strength * strength)
    amplification = 1 + strength / stats["total"] / F.greatest(score, F.lit(teleport))
    relaxation_factors = _chebyshev_factors(damping)
    for _ in range(_MAX_CHECKS):
        for _ in range(_STEPS_PER_CHECK):
            state = _step(gather, state, teleport, damping, next(relaxation_factors))
        state, maxima = materialise_with_metrics(
            state, misfit=F.max(residual), leverage=F.max(amplification)
        )
        if maxima["misfit"] * maxima["leverage"] <= tolerance:
            return state.select("node", "score")
    raise ValueError(
        f"PageRank cannot reach a relative error of {tolerance} at damping {damping}"
    )


def _weighted_sum() -> Column:
    return F.sum(F.col("weight") * F.col("value"))


def _chebyshev_factors(damping: float) -> Iterator[float]:
    yield 1.0
    factor = 2.0
    while True:
        factor = 1 / (1 - damping**2 * factor / 4)
        yield factor


def _step(
    gather: Gather, state: DataFrame, teleport: float, damping: float, relaxation: float
) -> DataFrame:
    strength = F.col("strength")
    current = F.col("current")
    previous = F.col("previous")
    messages = state.select(
        "node", (current / strength).alias("value"), strength, current, previous
    )
    score = teleport + damping * F.col("value")
    return gather(messages, _weighted_sum()).select(
        "node",
        strength,
        score.alias("score"),
        (previous + relaxation * (score - previous)).alias("current"),
        current.alias("previous"),
    )
