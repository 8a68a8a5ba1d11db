"""Substring deduplication using a depth-limited radix sort of all suffixes in the corpus.

Suffixes are sorted only by their first ``width`` bytes (their *window*), most significant digit
first. A suffix in a singleton bucket is unique and is excluded from later passes. The groups still
tied at the end are exactly the duplicate windows.

1. The leading digit is a hash of the window's anchor (see ``suffixes``) rather than its first
   bytes. Adjacent suffixes then share a digit and are shuffled as one run, without their text.
2. Only runs that share a digit load their bytes. Identical runs are combined before the shuffle.
3. Buckets that are still too large for a task are split by further digits in distributed passes.
4. Tasks resolve each bucket by comparing raw bytes, so hash collisions cannot change the result.

Only unique suffixes are joined back to their documents. Each belongs to exactly one document, so a
passage with a billion copies is a single row from step 2 onwards.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.functions.columns import column
from fundlens.llm.arrays import (
    counts_to_offsets,
    from_list_array,
    parent_indices,
    ranges,
    to_list_array,
)
from fundlens.llm.suffixes import SuffixRuns, anchored_runs, find_tied_suffixes
from fundlens.llm.tasks import (
    Batches,
    map_batches,
    map_groups,
    sub_batch_slices,
    slices_by_weight,
    utf8_bytes,
    row_struct,
)
from fundlens.operators.joins import skew_join
from fundlens.sources.scratch import (
    eager_shuffle_cleanup,
    materialise,
    materialise_with_count,
    release,
)

RUNS_PER_BUCKET = 1000

# Maximum number of distinct anchor offsets per bucket after each successive split. At 1, a bucket
# holds a single window.
_OFFSETS_PER_BUCKET = (32, 4, 1)
_RUNS_PER_SORT = 1000
_DOCUMENT_KEY = ["owner", "check"]
_RUN_SCHEMA = "owner long, check int, first long, lead long, digit long, data binary"
_RESULT_SCHEMA = "struct<spans: array<struct<start: long, end: long>>, kept: binary>"


def find_duplicate_spans(
    documents: DataFrame,
    width: int = 200,
    *,
    whole_characters: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
    output: str = "repeats",
    bucket_runs: int = RUNS_PER_BUCKET,
) -> DataFrame:
    """Add a struct column ``output`` with the duplicate ``spans`` and remaining bytes (``kept``).

    A byte of UTF-8 text is a duplicate if it lies in a ``width``-byte substring that also occurs at
    another position, in the same document or any other. All occurrences are marked, including the
    first. Spans are maximal, end-exclusive byte ranges. With ``whole_characters``, they are extended
    to character boundaries so that the remaining bytes are valid text.

    Null text is treated as empty, and text shorter than ``width`` is left unchanged. Long texts are
    processed in slices, with no length limit. Each row counts as a separate occurrence even if its
    id is null or duplicated, so identical rows are all marked as duplicates. Other columns pass
    through, except an existing ``output`` column, which is replaced. Empty input gives empty output.
    """
    if width < 1:
        raise ValueError("A window needs a byte or more")
    text = utf8_bytes(text_column)
    keyed_df = documents.select(
        F.coalesce(column(id_column).cast("long"), F.xxhash64(text)).alias("owner"),
        F.hash(text).alias("check"),
        row_struct(documents),
    )
    text = F.coalesce(F.col("row")[text_column].cast("binary"), F.lit(b""))
    with eager_shuffle_cleanup(documents.sparkSession):
        unique_df = _unique_suffixes(
            keyed_df.select(*_DOCUMENT_KEY, text.alias("text")), width, bucket_runs
        )

    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, unique_ranges in batches:
            for rows in sub_batch_slices(texts):
                yield _remove_spans(
                    texts[rows].to_pylist(),
                    unique_ranges[rows],
                    width,
                    whole_characters,
                )

    passthrough_columns = (
        F.col("row")[name].alias(name) for name in documents.drop(output).columns
    )
    result = F.arrow_udf(remove_spans_udf, _RESULT_SCHEMA)(text, "stretches").alias(
        output
    )
    return keyed_df.join(unique_df, _DOCUMENT_KEY, "left").select(
        *passthrough_columns, result
    )


def remove_duplicate_spans(
    documents: DataFrame,
    width: int = 200,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove the spans found by ``find_duplicate_spans``, preserving the input columns.

    Documents left with only whitespace after removal are dropped. Null and empty inputs are kept.
    """
    input_df = documents.select(
        column(id_column).alias("doc_id"),
        column(text_column).alias("text"),
        row_struct(documents.drop(text_column)),
    )
    spans_df = find_duplicate_spans(input_df, width, whole_characters=True)
    is_unchanged = F.size("spans") == 0
    remaining_text = F.col("kept").cast("string")
    text = F.when(is_unchanged, F.col("text")).otherwise(remaining_text)
    return (
        spans_df.select("row", "text", F.inline(F.array("repeats")))
        .filter(is_unchanged | remaining_text.rlike(r"\S"))
        .select("row.*", text.alias(text_column))
        .select(*map(column, documents.columns))
    )


def _unique_suffixes(texts_df: DataFrame, width: int, bucket_runs: int) -> DataFrame:
    """Return each document's ranges (``stretches``) of suffixes whose window occurs only once."""
    digits_df = map_batches(
        texts_df,
        partial(_leading_digits, width),
        "owner long, check int, stretch long, digit long",
    )
    singletons_df = materialise(
        digits_df.groupBy("digit")
        .agg(
            F.count("*").alias("runs"),
            *_singleton_aggregates(*_DOCUMENT_KEY, "stretch"),
        )
        .filter("runs = 1")
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.collect_list("stretch").alias("stretches"))
    )
    runs = map_batches(
        texts_df.join(singletons_df, _DOCUMENT_KEY, "left"),
        partial(_non_unique_runs, width),
        _RUN_SCHEMA,
    )
    buckets_df, materialised_dfs = _bounded_buckets(
        runs.withColumn("copies", F.lit(1)), width, bucket_runs
    )
    resolved_df = map_groups(
        buckets_df,
        "digit",
        partial(_resolve_buckets, width),
        "owner long, check int, stretch long",
    )
    unique_df = materialise(
        singletons_df.union(resolved_df.withColumn("stretch", F.array("stretch")))
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.flatten(F.collect_list("stretches")).alias("stretches"))
    )
    release(singletons_df, *materialised_dfs)
    return unique_df


def _singleton_aggregates(*names: str) -> list[Column]:
    """Build aggregates whose values are only used for single-row groups."""
    return [F.min(name).alias(name) for name in names]


def _bounded_buckets(
    runs: DataFrame, width: int, limit: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return distinct runs, at most ``limit`` per digit, and the materialised tables backing them."""
    bounded_dfs, materialised_dfs = [], []
    for offsets_per_bucket in (*_OFFSETS_PER_BUCKET, None):
        distinct_df = materialise(
            runs.groupBy("digit", "lead", "data").agg(
                F.sum("copies").alias("copies"),
                *_singleton_aggregates(*_DOCUMENT_KEY, "first"),
            )
        )
        sizes_df = distinct_df.groupBy("digit").count()
        oversized_df, num_oversized = materialise_with_count(
            sizes_df.filter(F.col("count") > limit)
        )
        materialised_dfs += [distinct_df, oversized_df]
        if num_oversized == 0 or offsets_per_bucket is None:
            return (
                reduce(DataFrame.unionByName, bounded_dfs, distinct_df),
                materialised_dfs,
            )
        flagged_df = skew_join(
            distinct_df, oversized_df, ["digit"], spread_by=["data"], how="left"
        )
        bounded_dfs.append(flagged_df.filter("count IS NULL").drop("count"))
        runs = _with_next_digit(
            flagged_df.filter("count IS NOT NULL"), width, offsets_per_bucket
        )


def _with_next_digit(runs: DataFrame, width: int, offsets_per_bucket: int) -> DataFrame:
    """Split runs by anchor offset, hashing the bytes common to a part's windows into its new digit."""
    lead = F.col("lead")
    part_start = F.col("part") * offsets_per_bucket
    last_lead = lead - (F.length("data") - width)
    max_lead = F.least(lead, part_start + offsets_per_bucket - 1)
    min_lead = F.greatest(last_lead, part_start)
    shared_bytes = F.substring(
        "data", lead - part_start + 1, F.lit(width - offsets_per_bucket + 1)
    )
    parts = F.sequence(
        F.floor(last_lead / offsets_per_bucket), F.floor(lead / offsets_per_bucket)
    )
    return runs.withColumn("part", F.explode(parts)).select(
        *_DOCUMENT_KEY,
        "copies",
        (F.col("first") + lead - max_lead).alias("first"),
        max_lead.alias("lead"),
        F.xxhash64("digit", "part", shared_bytes).alias("digit"),
        F.substring("data", lead - max_lead + 1, max_lead - min_lead + width).alias(
            "data"
        ),
    )


def _pack_pair(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Pack two 32-bit integers into 64 bits. Suffix ranges are packed as (first, count)."""
    return high << 32 | low


def _batch_with_document_key(
    batch: pa.RecordBatch, rows: np.ndarray, **columns
) -> pa.RecordBatch:
    return pa.record_batch(
        {**{name: batch[name].take(rows) for name in _DOCUMENT_KEY}, **columns}
    )


def _iter_sub_batch_runs(
    batches: Batches, width: int
) -> Iterator[tuple[pa.RecordBatch, list, SuffixRuns]]:
    for batch in batches:
        for rows in sub_batch_slices(batch["text"]):
            texts = batch["text"][rows].to_pylist()
            if run_chunks := list(anchored_runs(texts, width)):
                yield batch[rows], texts, SuffixRuns(
                    *map(np.concatenate, zip(*run_chunks, strict=True))
                )


def _leading_digits(width: int, batches: Batches) -> Batches:
    for batch, _, runs in _iter_sub_batch_runs(batches, width):
        yield _batch_with_document_key(
            batch,
            runs.text,
            stretch=_pack_pair(runs.first, runs.count),
            digit=runs.digit,
        )


def _non_unique_runs(width: int, batches: Batches) -> Batches:
    for batch, texts, runs in _iter_sub_batch_runs(batches, width):
        packed_ranges, offsets = from_list_array(batch["stretches"])
        singleton_keys = _pack_pair(
            parent_indices(np.diff(offsets)), packed_ranges >> 32
        )
        candidates = np.flatnonzero(
            ~np.isin(
                _pack_pair(runs.text, runs.first), singleton_keys, assume_unique=True
            )
        )
        for start in range(0, len(candidates), 10_000):
            text_indices, first, count, lead, digit = (
                field[candidates[start:][:10_000]] for field in runs
            )
            byte_ranges = np.column_stack(
                [text_indices, first, first + count + width - 1]
            ).tolist()
            data = pa.array(
                [texts[index][begin:end] for index, begin, end in byte_ranges]
            )
            yield _batch_with_document_key(
                batch, text_indices, first=first, lead=lead, digit=digit, data=data
            )


def _resolve_buckets(width: int, batch: pa.RecordBatch, buckets: np.ndarray) -> Batches:
    sizes = np.diff(buckets)
    for bucket_slice in slices_by_weight(sizes, _RUNS_PER_SORT):
        runs = batch[buckets[bucket_slice.start] : buckets[bucket_slice.stop]]
        data = runs["data"].to_pylist()
        offsets = counts_to_offsets(np.array(list(map(len, data))))
        counts = np.diff(offsets) - width + 1
        run_ids = parent_indices(counts)
        offset_in_run = ranges(0, counts)
        starts = offsets[run_ids] + offset_in_run
        anchor_offset = runs["lead"].to_numpy()[run_ids] - offset_in_run
        bucket_ids = (
            parent_indices(sizes[bucket_slice])[run_ids] * width + anchor_offset
        )

        is_tied = np.zeros(offsets[-1], bool)
        is_tied[find_tied_suffixes(b"".join(data), starts, bucket_ids, width)] = True
        is_unique = ~is_tied[starts] & (runs["copies"].to_numpy() == 1)[run_ids]
        boundaries = np.flatnonzero(
            (offset_in_run == 0) | (is_unique != np.roll(is_unique, 1))
        )
        range_starts = boundaries[is_unique[boundaries]]
        count = np.diff(boundaries, append=len(run_ids))[is_unique[boundaries]]
        first = (
            runs["first"].to_numpy()[run_ids[range_starts]]
            + offset_in_run[range_starts]
        )
        yield _batch_with_document_key(
            runs, run_ids[range_starts], stretch=_pack_pair(first, count)
        )


def _remove_spans(
    texts: list[bytes], unique_ranges: pa.Array, width: int, whole_characters: bool
) -> pa.Array:
    packed_ranges, offsets = (
        array.tolist() for array in from_list_array(unique_ranges)
    )
    all_boundaries, span_counts, remaining_texts = [], [], []
    for index, text in enumerate(texts):
        text_ranges = sorted(packed_ranges[offsets[index] : offsets[index + 1]])
        boundaries = _span_boundaries(text, text_ranges, width, whole_characters)
        gaps = zip([0, *boundaries[1::2]], [*boundaries[::2], len(text)], strict=True)
        remaining_texts.append(b"".join(text[start:end] for start, end in gaps))
        all_boundaries += boundaries
        span_counts.append(len(boundaries) // 2)
    endpoints = [pa.array(all_boundaries[side::2], pa.int64()) for side in (0, 1)]
    flat_spans = pa.StructArray.from_arrays(endpoints, ["start", "end"])
    spans = to_list_array(flat_spans, counts_to_offsets(np.array(span_counts)))
    return pa.StructArray.from_arrays(
        [spans, pa.array(remaining_texts, pa.binary())], ["spans", "kept"]
    )


def _span_boundaries(
    text: bytes, unique_ranges: list[int], width: int, whole_characters: bool
) -> list[int]:
    """Return alternating start and end byte offsets covering the windows between unique ranges."""
    boundaries, start = [], 0
    for packed_range in (*unique_ranges, _pack_pair(len(text) - width + 1, 0)):
        first, count = divmod(packed_range, 2**32)
        if start < first:
            end = first - 1 + width
            while whole_characters and start > 0 and text[start] >> 6 == 0b10:
                start -= 1
            while whole_characters and end < len(text) and text[end] >> 6 == 0b10:
                end += 1
            if boundaries and start <= boundaries[-1]:
                boundaries[-1] = end
            else:
                boundaries += [start, end]
        start = first + count
    return boundaries
