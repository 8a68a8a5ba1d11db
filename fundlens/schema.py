"""Column lists, table schemas and funding-round amount ranges shared by every job.

A *deal* is one investor's investment in one funding round of one company.
"""

DEAL_FIELDS = (
    "company_name",
    "sector",
    "city",
    "funding_amount",
    "round",
    "investor",
    "date",
    "country",
)
CLEAN_COLUMNS = (*DEAL_FIELDS, "year")

# A source needs all of these columns to support the standard funding queries.
REQUIRED_COLUMNS = ("company_name", "sector", "funding_amount", "date", "round")

# Composite key that groups deals into one funding event.
EVENT_COLUMNS = ("company_name", "date", "round")

RAW_DEAL_SCHEMA = ", ".join(f"{name} string" for name in DEAL_FIELDS)
CLEAN_DEAL_SCHEMA = (
    "company_name string, sector string, city string, funding_amount double, round string, "
    "investor string, date date, country string, year int"
)
STORED_DEAL_SCHEMA = (
    "id bigint, company_name string, sector string, city string, funding_amount double, "
    "round string, investor string, date date, year int, country string"
)
LOAD_HISTORY_SCHEMA = "id bigint, run_at timestamp, rows_loaded bigint"
FEED_SCHEMA = (
    "message_id bigint, deal_id bigint, change_type string, provider string, "
    f"sent_at timestamp, received_at timestamp, {RAW_DEAL_SCHEMA}"
)
DELIVERED_LINE_SCHEMA = "file_id bigint, line_no bigint, line_text string"

# Expected (min, max) deal amount for each funding round, with a default for unlisted rounds.
ROUND_RANGES = {
    "Seed": (50_000, 2_000_000),
    "Pre-Series A": (500_000, 5_000_000),
    "Bridge": (1_000_000, 8_000_000),
    "Series A": (2_000_000, 20_000_000),
    "Series B": (15_000_000, 80_000_000),
    "Series C": (50_000_000, 300_000_000),
}
OTHER_ROUND_RANGE = (100_000, 10_000_000)
