"""Link and merge deal reports across sources, despite misspellings, missing values and revisions.

1. Identical reports are deduplicated into records.
2. Records are sorted several ways, and each is compared with its successor in each order (the
   sorted-neighbourhood method of Hernández and Stolfo, 1995). This yields a few pairs per record,
   however many records one company or investor has.
3. An agreement model is fitted on those pairs.
4. The model scores them, along with all pairs of complete records of one company within its date
   and amount tolerances. A grid index finds these however many other records sort between them.
5. Each connected component of matches becomes one deal, whose fields are chosen by source vote.

Records are shuffled once by company and once by investor, and pairs are generated and compared
within those partitions. Skewed names with too many records for that are split across tasks.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.amounts import is_valid_amount
from fundlens.functions.columns import most_frequent, present
from fundlens.functions.dates import null_if_placeholder
from fundlens.functions.text import name_match_key, null_if_missing_word
from fundlens.matching.agreement import (
    CLOSE_DAYS,
    FIELDS,
    MAX_REVISION_RATIO,
    AgreementModel,
    agreement_levels,
)
from fundlens.matching.near_duplicates import grid_cells_within
from fundlens.operators.components import connected_components
from fundlens.operators.joins import TILE_ROWS, skew_join, tiled_join
from fundlens.operators.ordering import find_large_groups, number_rows, sequence_groups
from fundlens.schema import DEAL_FIELDS
from fundlens.session import ROWS_PER_TASK, partitions_for_count
from fundlens.sources.scratch import materialise, materialise_with_count, release
from fundlens.sources.store import Store

# In each order, the first two fields are the blocking key and the rest are the sort key. An error
# in any one field, and in most pairs of fields, leaves an order that still pairs the reports.
SORT_ORDERS = (
    ("company", "investor", "day", "amount"),
    ("company", "investor", "stage", "amount"),
    ("company", "day", "amount", "investor"),
    ("company", "amount", "day", "investor"),
    ("investor", "day", "amount", "company"),
    ("investor", "day", "company", "amount"),
    ("investor", "amount", "company", "day"),
)
_IDENTIFYING_FIELDS = ("company", "investor", "day", "amount")

# Match keys of the missing-value placeholders that cleaning does not remove.
PLACEHOLDER_CORES = ("", "na", "nan", "none", "null")


def link_reports(
    sources: Mapping[str, DataFrame], store: Store, min_probability: float = 0.5
) -> DataFrame:
    """Merge tables of normalised reports, keyed by source name, into one row per deal.

    Each row has a ``deal_id``, the deal columns, the number of distinct ``versions``, and a
    ``<source>_reports`` count per source; every input row is counted in exactly one deal. Writes
    these ``deals``, the ``records`` with their assigned deal, and the fitted model to the store.
    """
    count_cols = [f"{name}_reports" for name in sources]
    records, record_count = materialise_with_count(_build_distinct_records(sources))
    num_partitions = partitions_for_count(store.spark, record_count)
    pairs = materialise(
        _generate_candidate_pairs(
            records.select("record_id", "traits.*"), num_partitions
        )
    )
    model = AgreementModel.fit(pairs.filter("is_adjacent"))
    scored = pairs.withColumn("probability", model.match_probability())
    labels = connected_components(
        _select_safe_links(scored.filter(scored.probability >= min_probability))
    )

    linked = records.drop("traits").join(
        labels.toDF("record_id", "label"), "record_id", "left"
    )
    assigned = linked.withColumns(
        {"deal_id": F.coalesce("label", "record_id"), "is_linked": present("label")}
    )
    with store.update() as version:
        version.notes["agreement_model"] = model.describe()
        stored = version.replace("records", assigned.drop("label"))
        release(records, pairs)
        return version.replace(
            "deals", _merge_records(stored, count_cols, num_partitions)
        )


def _build_distinct_records(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Deduplicate reports, adding per-source counts and a ``traits`` struct of fields to compare."""
    amount = F.col("funding_amount")
    tagged = (
        df.select(*DEAL_FIELDS, F.lit(name).alias("source"))
        for name, df in sources.items()
    )
    deduplicated = (
        reduce(DataFrame.unionByName, tagged)
        .withColumn("funding_amount", F.when(is_valid_amount(amount), amount))
        .withColumn("date", null_if_placeholder(F.col("date")))
        .groupBy(*DEAL_FIELDS)
        .agg(
            *(
                F.count_if(F.col("source") == name).alias(f"{name}_reports")
                for name in sources
            )
        )
    )
    records = number_rows(deduplicated, "record_id")

    names = {"company": "company_name", "investor": "investor", "stage": "round"}
    match_keys = {
        f"{field}_core": name_match_key(F.col(name)) for field, name in names.items()
    }
    source_bits = (
        F.when(F.col(f"{name}_reports") > 0, 2**bit).otherwise(0)
        for bit, name in enumerate(sources)
    )
    values = {
        **{
            name: null_if_missing_word(F.col(f"{name}_core"), PLACEHOLDER_CORES)
            for name in names
        },
        "day": F.col("date"),
        "amount": amount,
        "sources": sum(source_bits),
    }
    match_fields = F.struct(*(values[name].alias(name) for name in FIELDS))
    return records.withColumns(match_keys).select(
        *records.columns, match_fields.alias("traits")
    )


def _generate_candidate_pairs(records: DataFrame, num_partitions: int) -> DataFrame:
    """Return distinct pairs with agreement levels and ``is_adjacent`` for sort-order neighbours."""
    by_company, company_skewed = _partition_by_name(
        records, "company", TILE_ROWS, num_partitions
    )
    by_investor, investor_skewed = _partition_by_name(
        records, "investor", ROWS_PER_TASK, num_partitions
    )
    adjacent = [
        _find_adjacent_pairs(by_company, "company"),
        _find_adjacent_pairs(by_investor, "investor"),
    ]
    within_tolerance = [_find_tolerance_pairs(by_company)]
    if company_skewed is not None:
        adjacent.append(_find_adjacent_pairs_sliced(company_skewed, "company"))
        within_tolerance.append(_find_tolerance_pairs_tiled(company_skewed))
    if investor_skewed is not None:
        adjacent.append(_find_adjacent_pairs_sliced(investor_skewed, "investor"))
    comparisons = [_compare_pairs(pairs, True) for pairs in adjacent]
    comparisons += [_compare_pairs(pairs, False) for pairs in within_tolerance]
    candidates = reduce(DataFrame.unionByName, comparisons)
    group_cols = candidates.drop("is_adjacent").columns
    return candidates.groupBy(*group_cols).agg(
        F.bool_or("is_adjacent").alias("is_adjacent")
    )


def _partition_by_name(
    records: DataFrame, name: str, max_rows: int, num_partitions: int
) -> tuple[DataFrame, DataFrame | None]:
    """Repartition records by column ``name``, splitting off keys with over ``max_rows`` rows.

    The records of those skewed keys are returned second, or None if there are none.
    """
    non_null = records.filter(present(name))
    skewed_keys, count = materialise_with_count(
        find_large_groups(non_null, name, max_rows)
    )
    if not count:
        return non_null.repartition(num_partitions, name), None
    non_skewed, skewed = (
        skew_join(non_null, skewed_keys, [name], spread_by=["record_id"], how=how)
        for how in ("anti", "semi")
    )
    return non_skewed.repartition(num_partitions, name), materialise(skewed)


def _record_struct() -> Column:
    return F.struct("record_id", *FIELDS)


def _blocking_and_sort_keys(name: str) -> list[tuple[Column, Column]]:
    """Return the nullable blocking key and the sort key of each order that starts with ``name``."""
    # Truncate cents and map to a fixed-width scale so that amounts sort correctly as strings.
    truncated_amount = F.col("amount") - F.col("amount") % 1
    amount_key = F.floor((F.log1p(truncated_amount) + 1000) * 1e9)

    def build_keys(order_index: int, order: Sequence[str]) -> tuple[Column, Column]:
        keys = [amount_key if field == "amount" else F.col(field) for field in order]
        blocking_key = F.when(
            present(*order[:2]), F.xxhash64(F.lit(order_index), *keys[:2])
        )
        sort_key = F.array_join(
            F.array(*(key.cast("string") for key in keys[2:])), " ", ""
        )
        return blocking_key.alias("block"), sort_key.alias("place")

    return [
        build_keys(i, order) for i, order in enumerate(SORT_ORDERS) if order[0] == name
    ]


def _find_adjacent_pairs(partitioned: DataFrame, name: str) -> DataFrame:
    """Return the pairs (``one``, ``other``) adjacent in a sort order that starts with ``name``."""
    with_next, next_cols = partitioned, []
    for order_index, keys in enumerate(_blocking_and_sort_keys(name)):
        block_window = Window.partitionBy("block", name).orderBy("place", "record_id")
        keyed = with_next.select(*partitioned.columns, *next_cols, *keys)
        next_cols.append(f"next_{order_index}")
        next_record = F.when(
            present("block"), F.lead(_record_struct()).over(block_window)
        )
        with_next = keyed.withColumn(next_cols[-1], next_record)
    pairs = with_next.select(
        _record_struct().alias("one"), F.explode(F.array(*next_cols)).alias("other")
    )
    return pairs.filter(present("other"))


def _find_adjacent_pairs_sliced(records: DataFrame, name: str) -> DataFrame:
    """Variant of ``_find_adjacent_pairs`` for names whose blocks may be too large for one task."""
    key_structs = F.array(*(F.struct(*keys) for keys in _blocking_and_sort_keys(name)))
    keyed = records.select(
        "record_id", _record_struct().alias("one"), F.inline(key_structs)
    )
    sort_cols = ["place", "record_id"]
    adjacent = sequence_groups(
        keyed.filter(present("block")), "block", sort_cols, peek="one"
    )
    return adjacent.select("one", F.col("next_one").alias("other")).filter(
        present("other")
    )


def _grid_columns() -> dict[str, Column]:
    """Return columns for a complete record's grid cell per axis and the cells within tolerance."""
    day = F.col("day")
    log_tolerance = math.log(MAX_REVISION_RATIO) + 1e-9

    def day_cells(date: Column, radius: float) -> Column:
        return grid_cells_within(F.unix_date(date), radius, 4 * CLOSE_DAYS)

    def amount_cells(factor: int, radius: float) -> Column:
        # Below this floor, amounts that differ only by cents would exceed the revision tolerance.
        log_amount = F.greatest(F.log("amount") + math.log(factor), F.lit(math.log(4)))
        return grid_cells_within(log_amount, radius, 4 * log_tolerance)

    def union_cells(*arrays: Column) -> Column:
        return F.when(
            present(*_IDENTIFYING_FIELDS), F.array_distinct(F.concat(*arrays))
        )

    swapped = F.when(
        F.day(day) <= 12, F.make_date(F.year(day), F.day(day), F.month(day))
    )
    return {
        "own_day": day_cells(day, 0)[0],
        "own_amount": amount_cells(1, 0)[0],
        "day_cells": union_cells(
            day_cells(day, CLOSE_DAYS), day_cells(swapped.otherwise(day), 0)
        ),
        "amount_cells": union_cells(
            amount_cells(1, log_tolerance),
            amount_cells(100, 1e-3),
            amount_cells(1000, 1e-3),
        ),
    }


def _find_tolerance_pairs(partitioned: DataFrame) -> DataFrame:
    """Pair complete records of one company, including all within the date and amount tolerances."""
    grid = _grid_columns()
    is_own_cell = grid["own_day"] == F.col("day_cell")
    candidate = F.when(
        is_own_cell,
        F.struct(_record_struct().alias("other"), grid["own_amount"].alias("cell")),
    )
    cell_records = F.collect_list(candidate).over(
        Window.partitionBy("company", "day_cell")
    )
    return (
        partitioned.withColumn("day_cell", F.explode(grid["day_cells"]))
        .withColumns({"residents": cell_records, "amount_cells": grid["amount_cells"]})
        .select(_record_struct().alias("one"), "amount_cells", F.inline("residents"))
        .filter(
            "array_contains(amount_cells, cell) AND one.record_id != other.record_id"
        )
        .select("one", "other")
    )


def _find_tolerance_pairs_tiled(records: DataFrame) -> DataFrame:
    """Variant of ``_find_tolerance_pairs`` for companies whose cells may not fit in one task."""
    complete = records.filter(present(*_IDENTIFYING_FIELDS))
    grid = _grid_columns()
    probes = (
        complete.withColumn("day_cell", F.explode(grid["day_cells"]))
        .withColumn("amount_cell", F.explode(grid["amount_cells"]))
        .select(
            F.xxhash64("company", "day_cell", "amount_cell").alias("cell"), "record_id"
        )
    )
    cell_key = F.xxhash64("company", grid["own_day"], grid["own_amount"])
    indexed = complete.select(
        cell_key.alias("cell"), F.col("record_id").alias("next_record_id")
    )
    id_cols = ("record_id", "next_record_id")
    record_lookup = complete.select("record_id", _record_struct())
    return (
        tiled_join(probes, indexed, ["cell"])
        .filter("record_id != next_record_id")
        .select(F.least(*id_cols), F.greatest(*id_cols))
        .toDF(*id_cols)
        .distinct()
        .join(record_lookup.toDF("record_id", "one"), "record_id")
        .join(record_lookup.toDF("next_record_id", "other"), "next_record_id")
        .select("one", "other")
    )


def _compare_pairs(pairs: DataFrame, is_adjacent: bool) -> DataFrame:
    """Return each pair's record ids (smaller first), missing-field counts and agreement levels."""
    ordered = pairs.select(F.least("one", "other"), F.greatest("one", "other"))
    one, other = F.col("one"), F.col("other")
    return ordered.toDF("one", "other").select(
        one["record_id"].alias("record_id"),
        other["record_id"].alias("next_record_id"),
        _count_missing_fields(one).alias("gaps"),
        _count_missing_fields(other).alias("next_gaps"),
        *agreement_levels(one, other),
        F.lit(is_adjacent).alias("is_adjacent"),
    )


def _count_missing_fields(record: Column) -> Column:
    return sum(record[name].isNull().cast("int") for name in _IDENTIFYING_FIELDS)


def _select_safe_links(matches: DataFrame) -> DataFrame:
    """Return the matches that are safe to link transitively, as two columns of record ids.

    A record with a missing field can match several deals and would wrongly merge them, so it keeps
    only its best match with a more complete record.
    """
    one = F.struct("gaps", F.col("record_id").alias("id"))
    other = F.struct(
        F.col("next_gaps").alias("gaps"), F.col("next_record_id").alias("id")
    )
    less_complete = F.greatest(one, other)
    more_complete = F.least(one, other)
    keep_all_key = F.when(less_complete["gaps"] == 0, more_complete["id"]).alias(
        "every_match"
    )
    best_match = F.max_by(
        more_complete["id"], F.struct("probability", more_complete["id"])
    ).alias("partner")
    return (
        matches.groupBy(less_complete["id"].alias("record"), keep_all_key)
        .agg(best_match)
        .drop("every_match")
    )


def _merge_records(
    records: DataFrame, count_cols: Sequence[str], num_partitions: int
) -> DataFrame:
    """Merge records into one row per deal, choosing each field's value by weighted vote.

    A record gets one vote per source that contains it, however often that source repeats it.
    """
    linked = records.filter("is_linked")
    # Whole records are cheaper to shuffle than per-field votes, so shuffle the votes only if a deal
    # is too large for one task.
    fits_in_task = find_large_groups(linked, "deal_id", ROWS_PER_TASK).isEmpty()
    partitioned = (
        linked.repartition(num_partitions, "deal_id") if fits_in_task else linked
    )
    weight = sum((F.col(name) > 0).cast("int") for name in count_cols).alias("weight")
    weighted = partitioned.select(
        "deal_id", weight, *(F.col(c).cast("string") for c in DEAL_FIELDS)
    )
    entries = (
        F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in DEAL_FIELDS
    )
    votes = (
        weighted.select("deal_id", "weight", F.inline(F.array(*entries)))
        .groupBy("deal_id", "field", "value")
        .agg(F.sum("weight").alias("votes"))
    )

    def resolve_field(name: str) -> Column:
        top_value = most_frequent(
            F.when(F.col("field") == name, F.col("value")), F.col("votes")
        )
        return top_value.cast(records.schema[name].dataType).alias(name)

    totals = linked.groupBy("deal_id").agg(
        F.count(F.lit(1)).alias("versions"),
        *(F.sum(name).alias(name) for name in count_cols),
    )
    merged = (
        votes.groupBy("deal_id")
        .agg(*map(resolve_field, DEAL_FIELDS))
        .join(totals, "deal_id")
    )
    unlinked = records.filter(~F.col("is_linked")).withColumn("versions", F.lit(1))
    deals = merged.unionByName(unlinked.select(*merged.columns))
    return deals.select(
        "deal_id", *DEAL_FIELDS, F.year("date").alias("year"), "versions", *count_cols
    )
