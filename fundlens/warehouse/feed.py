"""Convert provider messages into deal changes. Shared by the batch and streaming jobs.

A message is either ``new`` or ``amend``, which carry the full deal record, or ``withdraw``. The
latest valid message by ``sent_at`` determines a deal's state, with ties broken by the largest
message id. The result is therefore unaffected by arrival order and duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.cleaning.recipe import amount_rejection_reason, normalise
from fundlens.functions import text
from fundlens.functions.amounts import parse_amount
from fundlens.functions.columns import prevent_filter_pushdown, present
from fundlens.operators.ordering import last_per_group
from fundlens.schema import CLEAN_COLUMNS

NEW, AMEND, WITHDRAW = "new", "amend", "withdraw"
MESSAGE_ORDER = ("sent_at", "message_id")


def normalise_messages(feed_df: DataFrame) -> DataFrame:
    """Normalise each message's deal fields, leaving ``change_type`` and ``provider`` unchanged."""
    return normalise(feed_df, untouched=("change_type", "provider"))


def _rejection_reason(
    amount: Column, company_name: Column, require_name: bool
) -> Column:
    change_type = F.col("change_type")
    deal_error = amount_rejection_reason(amount)
    if require_name:
        deal_error = deal_error.when(company_name.isNull(), "no_company_name")
    return (
        F.when(~present("deal_id"), "no_deal_id")
        .when(~present("sent_at"), "no_sent_at")
        .when(change_type.isin(NEW, AMEND), deal_error)
        .when(~change_type.eqNullSafe(WITHDRAW), "unknown_change_type")
    )


def unusable_messages(feed_df: DataFrame, *, require_name: bool = False) -> DataFrame:
    """Return the distinct raw messages that ``changes`` rejects, each with its ``reason``."""
    null_markers = [F.lit(marker) for marker in text.NULL_MARKERS]
    company_name = text.null_if_empty(
        text.strip(text.null_if_missing_word(F.col("company_name"), null_markers))
    )
    parsed_df = feed_df.withColumn(
        "_amount", prevent_filter_pushdown(parse_amount(F.col("funding_amount")))
    )
    reason = _rejection_reason(F.col("_amount"), company_name, require_name).alias(
        "reason"
    )
    return (
        parsed_df.select(*feed_df.columns, reason).filter(present("reason")).distinct()
    )


def changes(feed_df: DataFrame, *, require_name: bool = False) -> DataFrame:
    """Return the valid messages, including duplicates. Deal columns are null when ``withdrawn``.

    With ``require_name``, ``new`` and ``amend`` messages must have a company name.
    """
    is_withdrawn = F.col("change_type") == WITHDRAW
    reason = _rejection_reason(
        F.col("funding_amount"), F.col("company_name"), require_name
    )
    valid_df = normalise_messages(feed_df).filter(reason.isNull())
    return valid_df.select(
        "deal_id",
        "message_id",
        "sent_at",
        is_withdrawn.alias("withdrawn"),
        *(F.when(~is_withdrawn, F.col(name)).alias(name) for name in CLEAN_COLUMNS),
    )


def get_latest_changes(changes_df: DataFrame) -> DataFrame:
    """Return the latest change for each deal."""
    return last_per_group(changes_df, ["deal_id"], MESSAGE_ORDER)
