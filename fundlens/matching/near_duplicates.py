"""Detect deals that were probably reported twice, with a slightly different date or amount."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.cleaning.steps import keep_positive_amounts
from fundlens.functions.columns import present
from fundlens.operators.joins import tiled_join

_TICKET_KEY = ("company_name", "investor", "round")
_TOLERANCES_PER_CELL = 8


def near_duplicates(
    deals: DataFrame, max_days: int = 7, max_percent: float = 1
) -> DataFrame:
    """Return deal pairs with the same company, investor and round and a similar date and amount.

    ``max_percent`` is relative to the larger amount. Deals are bucketed on a grid of date and log
    amount, and each probes only the cells within its tolerance, usually one. The cost therefore
    scales with the number of close pairs, even if one company and investor have most of the deals.
    """
    valid_deals = keep_positive_amounts(deals).filter(present(*_TICKET_KEY, "date"))
    # Add an epsilon so that rounding in the logarithm can't drop a pair on the boundary.
    log_tolerance = -math.log1p(-max_percent / 100) + 1e-9
    axes = {
        "day_cell": (F.unix_date("date"), max_days + 0.5),
        "amount_cell": (F.log("funding_amount"), log_tolerance),
    }

    def build_join_side(suffix: str, radius: int) -> DataFrame:
        binned = valid_deals
        for name, (position, tolerance) in axes.items():
            width = _TOLERANCES_PER_CELL * tolerance
            binned = binned.withColumn(
                name, F.explode(grid_cells_within(position, radius * tolerance, width))
            )
        value_cols = {"id": "id", "date": "date", "amount": "funding_amount"}
        renamed = (
            F.col(source).alias(f"{name}_{suffix}")
            for name, source in value_cols.items()
        )
        return binned.select(*_TICKET_KEY, *axes, *renamed)

    days_apart = F.abs(F.datediff("date_a", "date_b"))
    amount_diff = F.abs(F.col("amount_a") - F.col("amount_b"))
    return (
        tiled_join(
            build_join_side("a", radius=1),
            build_join_side("b", radius=0),
            [*_TICKET_KEY, *axes],
        )
        .filter((F.col("id_a") < F.col("id_b")) & (days_apart <= max_days))
        .filter(100 * amount_diff <= max_percent * F.greatest("amount_a", "amount_b"))
        .withColumn("days_apart", days_apart)
        .select("id_a", "id_b", "company_name", "days_apart", "amount_a", "amount_b")
    )


def grid_cells_within(position: Column, radius: float, width: float) -> Column:
    """Return the indices of the grid cells of size ``width`` within ``radius`` of ``position``."""
    return F.sequence(
        *(F.floor((position + sign * radius) / width) for sign in (-1, 1))
    )
