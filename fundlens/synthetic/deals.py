"""Valid synthetic deals. Output is deterministic for a given seed, regardless of partitioning."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions.amounts import expected_range
from fundlens.functions.columns import present
from fundlens.functions.draws import KeyedRandom
from fundlens.schema import DEAL_FIELDS, ROUND_RANGES

DEAL_KEY = ("company_name", "sector", "deal_no")

# Fictional cities and investors.
CITIES = (
    "Amarkot",
    "Belvaram",
    "Chandrigiri",
    "Devanpet",
    "Ilavur",
    "Kesarganj",
    "Mirzapalli",
    "Nilgaon",
    "Suryanadi",
    "Tarangpur",
)
INVESTORS = (
    "Amber Kite Capital",
    "Banyan Loop Partners",
    "Copper Heron Ventures",
    "Driftwood Lantern Fund",
    "Eighth Monsoon Capital",
    "Firefly Ridge Angels",
    "Granite Lotus Partners",
    "Halfmoon Ferry VC",
    "Indigo Anvil Ventures",
    "Juniper Compass Fund",
    "KLQ Saffron Capital",
    "Long Tamarind Growth",
)


@dataclass(frozen=True)
class Market:
    """Sampling parameters for deals. Rounds missing from ``ranges`` use the default range."""

    cities: Sequence[str] = CITIES
    investors: Sequence[str] = INVESTORS
    rounds: Sequence[str] = tuple(ROUND_RANGES)
    ranges: Mapping[str, tuple[float, float]] = field(default_factory=ROUND_RANGES.copy)
    first_year: int = 2018
    last_year: int = 2024
    country: str = "India"
    most_deals: int = 3


DEFAULT_MARKET = Market()


def generate_deal_slots(
    roster: DataFrame, seed: int, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Generate one or more rows per distinct named company and sector, numbered by ``deal_no``."""
    deal_count = KeyedRandom(seed, "company_name", "sector").integer(
        "deals", 1, market.most_deals
    )
    companies_df = (
        roster.filter(present("company_name"))
        .select("company_name", "sector")
        .distinct()
    )
    return companies_df.withColumn(
        "deal_no", F.explode(F.sequence(F.lit(1), deal_count))
    )


def draw_categories(
    slots: DataFrame, seed: int, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Sample a city, funding round and investor uniformly for each deal."""
    rng = KeyedRandom(seed, *DEAL_KEY)
    choices = {
        "city": market.cities,
        "round": market.rounds,
        "investor": market.investors,
    }
    return slots.withColumns(
        {name: rng.choice(name, values) for name, values in choices.items()}
    )


def draw_dates(
    slots: DataFrame, seed: int, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Sample each deal's date uniformly from the market's year range."""
    start_date = date(market.first_year, 1, 1)
    end_date = date(market.last_year, 12, 31)
    day_offset = KeyedRandom(seed, *DEAL_KEY).integer(
        "date", 0, (end_date - start_date).days
    )
    return slots.withColumn("date", F.date_add(F.lit(start_date), day_offset))


def draw_amounts(
    slots: DataFrame, seed: int, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Sample each deal's amount from the range for its ``round``, rounded to two decimals."""
    low, high = expected_range(F.col("round"), market.ranges)
    amount = KeyedRandom(seed, *DEAL_KEY).uniform("amount", low, high)
    return slots.withColumn("funding_amount", F.rint(amount * 100) / 100)


def generate_deals(
    roster: DataFrame, seed: int, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Generate typed deals, keyed by ``DEAL_KEY``, for the companies in ``roster``."""
    return (
        generate_deal_slots(roster, seed, market)
        .transform(draw_categories, seed, market)
        .transform(draw_dates, seed, market)
        .transform(draw_amounts, seed, market)
        .withColumn("country", F.lit(market.country))
        .select(*DEAL_KEY, *(name for name in DEAL_FIELDS if name not in DEAL_KEY))
    )
