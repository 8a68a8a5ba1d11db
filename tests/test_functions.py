"""Tests for column expressions, against explicit examples and Python reference implementations."""

import itertools
import math
import random
import re
import unicodedata
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fundlens.functions import amounts, csv_fields, dates, money, text
from fundlens.session import temporary_settings
from tests.samples import table

batch_settings = settings(
    max_examples=15, deadline=None, derandomize=True, database=None
)


def apply(spark, column_fn, values, data_type="string"):
    df = table(spark, f"value {data_type}", ((value,) for value in values))
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def assert_maps(spark, column_fn, examples, data_type="string"):
    assert (
        dict(zip(examples, apply(spark, column_fn, examples, data_type), strict=True))
        == examples
    )


def test_strip_matches_python(spark):
    padded = [f"{char}a {char}b{char}" for char in map(chr, range(1, 0x3100))]
    padded += (
        [value[1:] for value in padded]
        + [value[:-1] for value in padded]
        + ["", " ", "a"]
    )
    assert apply(spark, text.strip, padded) == [value.strip() for value in padded]


def test_null_markers_must_match_exactly(spark):
    examples = {
        "NA": None,
        "#N/A N/A": None,
        " NA ": " NA ",
        "none": "none",
        "": "",
        None: None,
    }
    assert_maps(spark, text.null_if_missing_word, examples)


def test_title_case_examples(spark):
    examples = {
        "pre-series a": "Pre-Series A",
        "o'neil 3d-AI": "O'Neil 3D-Ai",
        "a_b.c  d\te": "A_B.C  D\tE",
        "a| b||c |d| |": "A| B||C |D| |",
        "3D ǆungla": "3D ǅungla",
        " ÉCOLE öko ": " École Öko ",
        "アイabアCD": "アイAbアCd",
        "ΟΔΟΣ ΝΕΑ": "Οδος Νεα",
        "": "",
        None: None,
    }
    assert_maps(spark, text.title_case, examples)


def test_title_case_matches_python_on_european_letters(spark):
    cased_categories = ("Lu", "Ll", "Lt")
    letters = [
        char
        for char in map(chr, range(0x590))
        if unicodedata.category(char) in cased_categories
    ]
    # Skip letters without a case mapping, since a later Unicode version may add one.
    words = [f"{char}xY-x{char}y" for char in letters if char.upper() != char.lower()]
    assert apply(spark, text.title_case, words) == [word.title() for word in words]


def test_parse_amount_examples(spark):
    valid_examples = {
        "₹9,00,000": 900_000.0,
        "$ 1 200.50": 1200.5,
        "-$5": -5.0,
        "1e3": 1000.0,
        "1_000": 1000.0,
        "1.234,56": 1.23456,
        "+8.": 8.0,
    }
    invalid_inputs = [
        "",
        "$",
        "(5)",
        "€5",
        "$5M",
        "1d",
        "0x1p3",
        "1__0",
        "nan",
        "inf",
        "1e999",
        "१२",
        None,
    ]
    assert_maps(
        spark, amounts.parse_amount, valid_examples | dict.fromkeys(invalid_inputs)
    )


def test_negative_zero_is_parsed_as_zero(spark):
    (zero,) = apply(spark, amounts.parse_amount, ["-0.0"])
    assert math.copysign(1, zero) == 1


@batch_settings
@given(st.lists(st.text("0123456789" * 2 + "$₹,_.eE+- \xa0", max_size=7), min_size=150))
def test_parse_amount_matches_python(spark, texts):
    def parse_reference(value):
        try:
            number = float(re.sub(r"[$₹, \xa0]", "", value))
        except ValueError:
            return None
        return number if math.isfinite(number) else None

    assert apply(spark, amounts.parse_amount, texts) == list(
        map(parse_reference, texts)
    )


def test_amount_styles(spark):
    examples = {
        1234567.5: ["1234567.5", "$1,234,567.50", "$1,234,567", "₹1,234,567.50"],
        1200.0: ["1200.0", "$1,200.00", "$1,200", "₹1,200.00"],
        999.995: ["1000.0", "$1,000.00", "$1,000", "₹1,000.00"],
        -1.005: ["-1.01", "$-1.01", "$-1", "₹-1.01"],
        -0.001: ["0.0", "$0.00", "$0", "₹0.00"],
        1e42: [f"{10**42}.0", f"${10**42:,}.00", f"${10**42:,}", f"₹{10**42:,}.00"],
        math.inf: [None] * 4,
        math.nan: [None] * 4,
    }

    def format_all_styles(amount):
        return F.array(*amounts.amount_styles(amount).values())

    assert_maps(spark, format_all_styles, examples, "double")


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Apia"])
def test_parse_date_is_independent_of_session_time_zone(spark, zone):
    valid_examples = {
        "2020-1-5": date(2020, 1, 5),
        "2011-12-30 23:59:59": date(2011, 12, 30),
        "03/04/2020": date(2020, 3, 4),
        "13/04/2020": date(2020, 4, 13),
        "29 fEB 2020": date(2020, 2, 29),
        "1582-10-10": date(1582, 10, 10),
        "0001-01-01": date(1, 1, 1),
    }
    invalid_inputs = [
        "2020",
        "2020-02-30",
        "0000-01-01",
        "2020-01-05\n",
        "2020-01-05 24:00:00",
        "1/2/20",
    ]
    with temporary_settings(spark, {"spark.sql.session.timeZone": zone}):
        assert_maps(
            spark, dates.parse_date, valid_examples | dict.fromkeys(invalid_inputs)
        )


def test_record_splitting(spark):
    examples = {
        "a,,b,": ["a", "", "b", ""],
        '"x ""q"", y",z': ['x "q", y', "z"],
        '"",""""': ["", '"'],
        '"two\nlines",\\': ["two\nlines", "\\"],
        '"' + 'a""' * 20_000 + '"': ['a"' * 20_000],
        '"",' * 20_000: [""] * 20_001,
    } | dict.fromkeys(['a"b', '"a"b', ' "a"', '"open', None])

    def parse_fields(record):
        return F.transform(csv_fields.split_record(record), csv_fields.unquote)

    assert_maps(spark, parse_fields, examples)


def sum_groups(spark, groups):
    rows = [(key, amount) for key, group in enumerate(groups) for amount in group]
    partitioned_df = table(spark, "key int, amount double", rows).repartition(3)
    sums_df = partitioned_df.groupBy("key").agg(
        F.count("amount").alias("n"), *money.partial_sums(F.col("amount"))
    )
    output_cols = (
        money.total(),
        money.rounded_total(),
        money.rounded_total(F.col("n")),
    )
    return [tuple(row) for row in sums_df.orderBy("key").select(*output_cols).collect()]


def test_money_is_rounded_from_exact_decimal_sums(spark):
    rng = random.Random(3)
    groups = [
        [1.005],
        [2.675],
        [-0.125],
        [0.1] * 10,
        [5430585.0, 5813356.89],
        [0.002, 0.003],
    ]
    for _ in range(600):
        magnitude, decimal_places = 10 ** rng.randrange(12), rng.randrange(5)
        count = rng.randrange(1, 5)
        groups.append(
            [
                round(rng.uniform(-magnitude, magnitude), decimal_places)
                for _ in range(count)
            ]
        )

    def round_to_cents(number):
        return float(number.quantize(Decimal("0.01"), ROUND_HALF_UP))

    for group, (total, rounded, mean) in zip(
        groups, sum_groups(spark, groups), strict=True
    ):
        exact = sum(Decimal(repr(amount)) for amount in group)
        assert (rounded, mean) == (
            round_to_cents(exact),
            round_to_cents(exact / len(group)),
        )
        assert total == pytest.approx(float(exact), rel=1e-15)


def test_money_sums_handle_extreme_amounts(spark):
    groups = [[1e300, 1.0], [1.7e308], [1e-300], [1e22, 1e22]]
    for group, (total, rounded, _) in zip(
        groups, sum_groups(spark, groups), strict=True
    ):
        exact = float(sum(map(Fraction, group)))
        assert math.isclose(total, exact) and rounded == round(exact, 2)


def test_money_sums_are_independent_of_row_order(spark):
    orderings = list(itertools.permutations([0.1, 0.2, 0.3, 1e9 + 0.07]))
    assert len(set(sum_groups(spark, orderings))) == 1


@pytest.mark.parametrize("partitions", [1, 4])
def test_mean_is_exact_when_sum_exceeds_double_precision(spark, partitions):
    df = spark.range(400_000, numPartitions=partitions)
    sums_df = df.agg(*money.partial_sums(F.lit(99_999_999_999.0)))
    assert sums_df.select(money.rounded_total(400_000)).first()[0] == 99_999_999_999.0
