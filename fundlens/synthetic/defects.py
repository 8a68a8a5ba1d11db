"""Inject realistic export defects: mixed amount formats, invalid amounts, duplicates, random order.

Random values are derived from the seed and the ``key`` columns that identify each row.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.cleaning.steps import dates_as_text
from fundlens.functions.amounts import amount_styles, format_two_decimals
from fundlens.functions.draws import KeyedRandom
from fundlens.operators.ordering import number_rows
from fundlens.schema import DEAL_FIELDS
from fundlens.sources.csv import write_csv
from fundlens.synthetic.deals import DEAL_KEY, DEFAULT_MARKET, Market, generate_deals


@dataclass(frozen=True)
class DefectRates:
    """Per-row probability of each defect, and the range for negative amounts."""

    blank: float = 0.08
    copy: float = 0.05
    negative: float = 0.03
    zero: float = 0.02
    negative_range: tuple[float, float] = (-5000, -100)


DEFAULT_RATES = DefectRates()


def mix_amount_styles(deals: DataFrame, key: Sequence[str], seed: int) -> DataFrame:
    """Format each amount as a string, choosing uniformly among the source formats."""
    styles = amount_styles(F.col("funding_amount"))
    chosen_style = KeyedRandom(seed, *key).choice("style", list(styles))
    amount_text = F.coalesce(
        *(F.when(chosen_style == name, expr) for name, expr in styles.items())
    )
    return deals.withColumn("funding_amount", amount_text)


def inject_defects(
    deals: DataFrame, key: Sequence[str], seed: int, rates: DefectRates = DEFAULT_RATES
) -> DataFrame:
    """Randomly corrupt string amounts and duplicate rows, adding ``defect`` and ``copy_no``.

    Defects are sampled independently. Zero takes precedence over negative, and negative over
    blank. Duplicates are identical to the original row apart from ``copy_no``.
    """
    rng = KeyedRandom(seed, *key)
    defect = F.col("defect")
    defect_type = (
        F.when(rng.chance("zero", rates.zero), "zero")
        .when(rng.chance("negative", rates.negative), "negative")
        .when(rng.chance("blank", rates.blank), "blank")
        .otherwise("none")
    )
    amount = (
        F.when(defect == "zero", "0")
        .when(
            defect == "negative",
            format_two_decimals(rng.uniform("loss", *rates.negative_range)),
        )
        .when(defect == "blank", "")
        .otherwise(F.col("funding_amount"))
    )
    copy_count = F.when(rng.chance("copy", rates.copy), 2).otherwise(1)
    return (
        deals.withColumn("defect", defect_type)
        .withColumn("funding_amount", amount)
        .withColumn("copy_no", F.explode(F.sequence(F.lit(1), copy_count)))
    )


def shuffle_rows(df: DataFrame, key: Sequence[str], seed: int) -> DataFrame:
    """Assign each row a 1-based ``position`` in a reproducible random order."""
    return number_rows(df, "position", order_hash=KeyedRandom(seed, *key).bits("order"))


def generate_dirty_csv(
    roster: DataFrame,
    seed: int,
    output_dir: str,
    market: Market = DEFAULT_MARKET,
    rates: DefectRates = DEFAULT_RATES,
) -> str:
    """Write a shuffled, dirty CSV export for ``roster`` and return the directory of its files."""
    dirty_df = (
        generate_deals(roster, seed, market)
        .transform(mix_amount_styles, DEAL_KEY, seed)
        .transform(dates_as_text)
        .transform(inject_defects, DEAL_KEY, seed, rates)
        .orderBy(KeyedRandom(seed, *DEAL_KEY, "copy_no").bits("order"))
    )
    return write_csv(dirty_df.select(*DEAL_FIELDS), output_dir)
