"""Sample tables for the tests. All names and corrupted text are synthetic."""

import csv
import io
import itertools
import math
import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundlens import schema

SCHEMAS = {
    "raw_deals": schema.RAW_DEAL_SCHEMA,
    "companies": schema.STORED_DEAL_SCHEMA,
    "deal_files": "file_id bigint, header_line string",
    "deal_lines": schema.DELIVERED_LINE_SCHEMA,
    "deal_feed": schema.FEED_SCHEMA,
    "company_roster": "company_name string, sector string",
    "load_runs": schema.LOAD_HISTORY_SCHEMA,
    "rupee_rates": "rate_date date, rupees_per_dollar double",
}
HEADER = ",".join(schema.DEAL_FIELDS)
NOON = datetime(2025, 1, 14, 12, tzinfo=timezone.utc)


def _to_arrow_table(ddl: str, rows: Iterable[dict | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        r if isinstance(r, dict) else dict(zip(arrow_schema.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def table(spark: SparkSession, ddl: str, rows: Iterable[dict | tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and rows."""
    return spark.createDataFrame(_to_arrow_table(ddl, rows))


def write_tables(data_dir: Path, **tables: list) -> str:
    """Write all input tables to ``data_dir`` as Parquet; unspecified tables are empty."""
    for name, ddl in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(ddl, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def make_raw_deal(**overrides) -> dict:
    """Build a raw deal from valid defaults and the given field overrides."""
    defaults = (
        "Acme",
        "Retail",
        "Nilgaon",
        "$1,000",
        "Seed",
        "Kite VC",
        "2021-03-04",
        "Oria",
    )
    return dict(zip(schema.DEAL_FIELDS, defaults, strict=True)) | overrides


def raw_deals(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Create a DataFrame with one raw deal per dict of field overrides."""
    return table(
        spark, schema.RAW_DEAL_SCHEMA, (make_raw_deal(**fields) for fields in overrides)
    )


def make_stored_rows(overrides: Iterable[dict]) -> list[dict]:
    """Build one stored deal per dict of field overrides, with IDs starting at 1."""
    defaults = make_raw_deal(funding_amount=1000.0, date=date(2021, 3, 4))
    rows = (
        {"id": deal_id, **defaults, **fields}
        for deal_id, fields in enumerate(overrides, start=1)
    )
    return [{"year": row["date"] and row["date"].year, **row} for row in rows]


def make_stored_deals(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Return the output of ``make_stored_rows`` as a DataFrame."""
    return table(spark, schema.STORED_DEAL_SCHEMA, make_stored_rows(overrides))


def message(
    message_id: int, deal_id, change_type="new", minute: float = 0, **overrides
) -> dict:
    """Build a feed message sent ``minute`` minutes after ``NOON`` and received a second later."""
    sent_at = NOON + timedelta(minutes=minute)
    envelope = {
        "message_id": message_id,
        "deal_id": deal_id,
        "change_type": change_type,
        "provider": "alpha",
        "sent_at": sent_at,
        "received_at": sent_at + timedelta(seconds=1),
    }
    return envelope | make_raw_deal(**overrides)


_MISSING_VALUES = [None, "", " ", "\t", "\xa0", "N/A", "null", " NA ", "-"]
_RAW_VALUES = {
    "company_name": [
        *(
            "acme labs",
            "ACME LABS",
            "\u2003Acme Labs\u3000",
            "Acme  Labs",
            "o'neil 3d-AI",
        ),
        *(
            'say "hi", ltd.',
            "two\nlines",
            "#hash",
            "back\\slash\\",
            "éclair ÖKO",
            "рога и копыта",
        ),
        *("アイウ robo", "\x1fsep\x1c", "long name " * 400),
    ],
    "sector": ["retail", "Retail", "cold chain", "games, media", "e-mobility"],
    "city": ["nilgaon", "port d'or"],
    "funding_amount": [
        *(
            "$1,000",
            "₹1000.00",
            "1e3",
            "1_000",
            "1.234,56",
            "₹9,00,000",
            "$ 1 200.50",
            "1.005",
        ),
        *(
            "0",
            "-0.0",
            "-$5",
            "-2.675",
            "+7.",
            ".125",
            "1d",
            "1__0",
            "_1",
            "1e999",
            "nan",
            "$5M",
        ),
    ],
    "round": ["seed", "pre-series a", "SERIES A"],
    "investor": ["KLQ Capital", " KLQ Capital", "klq capital", "Kite VC"],
    "date": [
        *(
            "2023-01-05",
            "2023-1-5",
            " 2021-03-04\t",
            "2020-02-29",
            "2021-02-29",
            "0000-01-01",
        ),
        *(
            "0001-01-01",
            "9999-12-31",
            "2020",
            "21-01-05",
            "03/04/2020",
            "13/04/2020",
            "5 jAn 2021",
        ),
        *(
            "2021-03-04 23:59:59",
            "2021-03-04 25:00:00",
            "2021-03-04T01:00",
            "5 Sept 2021",
        ),
    ],
    "country": ["oria", "ORIA"],
}
_STORED_VALUES = {
    "company_name": [
        *(
            "Acme Labs",
            "Acme-Labs",
            "Acme Lab",
            "Acne Labs",
            "Acme Lbas",
            "Zed",
            "ZED",
            "",
            "None",
        ),
        *(
            "Émile Tools",
            "Emile Tools",
            '"Q", Ltd.\n',
            "𠀋 Trading",
            "～ Trading",
            " Padded ",
        ),
    ],
    "sector": ["Retail", "retail", "Cold Chain", ""],
    "city": ["Nilgaon", "Ilavur"],
    "round": ["Seed", "Series A", "Series B", "Series C", "Grant"],
    "investor": [
        "Kite VC",
        "kite vc",
        "Acme Labs",
        "A; B",
        "",
        *(f"Fund {n}" for n in range(9)),
    ],
    "date": [
        date(1970, 1, 1),
        *(
            date(2020, 12, 28) + timedelta(days)
            for days in (0, 7, 8, 365, 366, 800, 1100)
        ),
    ],
    "country": ["Oria", "Peria"],
}
_STORED_AMOUNTS = [
    0.004,
    1.005,
    2.675,
    99.0,
    100.0,
    101.01,
    50_000.0,
    2e6,
    123_456_789.125,
]
_HEADERS = [
    HEADER,
    "\ufeff" + HEADER,
    ",".join(f'"{name}"' for name in reversed(schema.DEAL_FIELDS)),
    HEADER + ',city,"notes, ""private"""',
    HEADER.replace(",country", ""),
    HEADER.replace("sector", "Sector"),
    HEADER.replace(",", ";"),
    '"' + HEADER,
    "\ufeff",
    "",
    None,
]
_EDGE_CASE_LINES = [
    None,
    "",
    " \t",
    "\xa0",
    HEADER,
    "short,line",
    'open,"quote',
    'a"b',
    '"a"b',
    "," * 12,
]


def _random_raw_deal(rng: random.Random) -> dict:
    return {
        name: rng.choice(_MISSING_VALUES if rng.random() < 0.1 else values)
        for name, values in _RAW_VALUES.items()
    }


def _random_stored_deal(rng: random.Random) -> dict:
    """Generate a skewed deal: each ``_STORED_VALUES`` column has its first value in ~1/3+ of rows."""
    fields = {
        name: rng.choices([values[0], rng.choice(values), None], [3, 6, 1])[0]
        for name, values in _STORED_VALUES.items()
    }
    return fields | {"funding_amount": rng.choice(_STORED_AMOUNTS)}


def _random_line(rng: random.Random) -> str | None:
    if rng.random() < 0.3:
        return rng.choice(_EDGE_CASE_LINES)
    buffer = io.StringIO()
    deal = _random_raw_deal(rng) if rng.random() < 0.7 else make_raw_deal()
    csv.writer(buffer).writerow(deal.values())
    return buffer.getvalue().removesuffix("\r\n")


def _random_message(rng: random.Random, message_id: int) -> dict:
    change_type = rng.choice(
        ["new", "new", "new", "amend", "amend", "withdraw", "AMEND", " new", None]
    )
    deal_id = rng.choice([7, rng.randrange(390, 420), rng.choice([None, 1, 2, 3])])
    fields = _random_raw_deal(rng) if rng.random() < 0.7 else {}
    base_message = message(
        message_id, deal_id, change_type, 30 * rng.randrange(60), **fields
    )
    delay = timedelta(seconds=rng.choice([-0.5, 0, 3600, 3600.000001, 9 * 86_400]))
    return base_message | {
        "provider": rng.choice(["alpha", "alpha", "Alpha ", "N/A", None]),
        "received_at": base_message["sent_at"] + delay,
        "sent_at": None if rng.random() < 0.05 else base_message["sent_at"],
    }


def make_edge_case_tables() -> dict[str, list]:
    """Build all input tables with many nulls, duplicates, ties, boundary values and skewed keys."""
    rng = random.Random(7)
    null_deal = dict.fromkeys(schema.DEAL_FIELDS)
    companies = make_stored_rows(
        [*(_random_stored_deal(rng) for _ in range(390)), *[{}] * 10]
    )
    messages = [_random_message(rng, message_id) for message_id in range(300)]
    file_ids = [0] * 5 + [*range(len(_HEADERS)), 99]
    rates = [
        (1, 80.0),
        (1, 82.0),
        (2, None),
        (3, 0.0),
        (4, math.nan),
        (5, math.inf),
        (6, 90.0),
    ]
    return {
        "raw_deals": [_random_raw_deal(rng) for _ in range(500)]
        + [make_raw_deal(), null_deal] * 100,
        "companies": companies,
        "deal_files": [*enumerate(_HEADERS), (50, HEADER)],
        "deal_lines": [
            (file_id, line_no, _random_line(rng))
            for line_no, file_id in zip(range(2, 600), itertools.cycle(file_ids))
        ],
        "deal_feed": messages + messages[::7] + messages[:1] * 40,
        "company_roster": [(row["company_name"], row["sector"]) for row in companies],
        "load_runs": [(3, NOON, 10), (8, NOON - timedelta(days=1), 0)],
        "rupee_rates": [(date(2023, 1, day), rate) for day, rate in rates],
    }
