"""Tests for the cleaning pipeline, using hand-written rows."""

from datetime import date

from pyspark.sql import functions as F

from fundlens.cleaning import recipe
from fundlens.cleaning.spellings import infer_date_format_by_group
from fundlens.sources.tables import read_table
from tests.comparison import assert_rows
from tests.samples import raw_deals

CLEAN_ROW = (
    "Acme",
    "Retail",
    "Nilgaon",
    1000.0,
    "Seed",
    "Kite VC",
    date(2021, 3, 4),
    "Oria",
    2021,
)


def test_deduplicates_after_normalising(spark):
    variant = {
        "company_name": " ACME\t",
        "funding_amount": "₹1000.00",
        "date": "2021-3-4",
    }
    assert_rows(recipe.clean(raw_deals(spark, {}, variant)), [CLEAN_ROW])


def test_counts_duplicates_before_validating_amounts(spark):
    amounts = ["0", "-0.0", "-5", None, "junk", "7"]
    raw_df = raw_deals(spark, *({"funding_amount": amount} for amount in amounts))
    assert_rows(recipe.funnel(raw_df), [(6, 2, 1, 2, 1)])


def test_extra_columns_are_trimmed_case_preserved_and_used_in_deduplication(spark):
    notes = F.explode(F.lit([" via eMail ", "via eMail", "NA", ""]))
    cleaned_df = recipe.clean(
        raw_deals(spark, {}).withColumn("notes.`raw`, internal", notes)
    )
    assert_rows(
        cleaned_df, [(*CLEAN_ROW[:-1], note, 2021) for note in ("via eMail", None)]
    )


def test_optional_columns_may_be_absent(spark):
    cleaned_df = recipe.clean(raw_deals(spark, {}).drop("city", "investor", "country"))
    assert_rows(
        cleaned_df, [("Acme", "Retail", 1000.0, "Seed", date(2021, 3, 4), 2021)]
    )


def test_applies_custom_cleaning_rules(spark):
    rules = recipe.CleaningRules(["?"], "€", ["day_first"], title_cased=[])
    fields = {
        "funding_amount": "€5",
        "date": "03/04/2020",
        "city": "?",
        "country": "NA",
    }
    cleaned_df = recipe.clean(raw_deals(spark, fields), rules).select(*fields)
    assert_rows(cleaned_df, [(5.0, date(2020, 4, 3), None, "NA")])


def test_ambiguous_date_counts_towards_both_formats(spark):
    def infer_format(*date_strings):
        return infer_date_format_by_group(
            raw_deals(spark, *({"date": text} for text in date_strings))
        )

    assert_rows(infer_format("03/04/2020"), [("month_first", 1, 1, 0)])
    assert_rows(
        infer_format("03/04/2020", "13/04/2020", "2020-01-01", "soon"),
        [("day_first", 4, 2, 1)],
    )
    assert_rows(infer_format("soon", None), [(None, 2, 0, 0)])
