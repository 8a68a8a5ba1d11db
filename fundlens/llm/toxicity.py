"""Toxicity severity scoring using ordinal regression on word and word-stem features.

Spark takes a bounded sample of the labelled documents, counts their features and selects those that
best separate toxic from clean. Only that small sparse matrix is fitted on the driver. Scoring is a
single pass over the full texts, without a shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.functions.columns import column
from fundlens.llm.arrays import (
    PREFIX_MASKS,
    GOLDEN_GAMMA,
    from_list_array,
    parent_indices,
    to_list_array,
)
from fundlens.llm.ordinal import Sparse, fit_cumulative_link, sigmoid
from fundlens.llm.tasks import (
    SUB_BATCH_BYTES,
    Batches,
    map_batches,
    sub_batch_slices,
    make_text_udf,
)
from fundlens.llm.words import Words, split_words
from fundlens.operators.ordering import top_per_group
from fundlens.sources.scratch import materialise, release

EXAMPLES_PER_GRADE = 5000
MAX_FEATURES = 2048

_STEM_BYTES = range(3, 9)
_PREFILTER_BITS = 18
# Counts are scaled to rates per this many words. Also added to each length to smooth short texts.
_TYPICAL_WORD_COUNT = 200
# Critical value of the likelihood-ratio statistic at p = 0.005.
_MIN_FEATURE_SCORE = 7.9
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
_UNICODE_PUNCTUATION = r"[\x{a0}-\x{bf}\x{2000}-\x{206f}\x{3000}-\x{303f}]"


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with a weight per feature hash and thresholds between ascending ``grades``."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def chances(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability of each grade for each text."""
        scores = _feature_matrix(self.features, texts).times(self.weights)
        exceedance_probs = sigmoid(scores[:, None] - self.thresholds)
        return -np.diff(exceedance_probs, axis=1, prepend=1, append=0)


def fit_severity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    grade_column: str = "grade",
    id_column: str = "doc_id",
    text_column: str = "text",
    split_flagged: int = 1,
    examples_per_grade: int = EXAMPLES_PER_GRADE,
    features: int = MAX_FEATURES,
) -> SeverityModel:
    """Fit a severity model to ``labels``, which grade some ids: 0 is clean, higher is more toxic.

    Training uses at most ``examples_per_grade`` documents per grade, sampled by hash and
    reweighted to the original grade distribution, and at most ``features`` features.

    Labels are often binary (0 or 1). In that case the flagged documents are split into
    ``split_flagged`` equal-sized grades by their density of discriminative features.

    Labels with a null id or grade, or no matching document, are ignored. Duplicate ids use the
    highest grade and the longest text. With fewer than two distinct grades there is nothing to
    separate, and the model predicts clean for every document.
    """
    doc_id = column(id_column).cast("long").alias("doc_id")
    examples = _build_training_examples(
        documents.select(doc_id, _valid_utf8(text_column).alias("text")),
        labels.select(doc_id, column(grade_column).cast("int").alias("grade")),
        examples_per_grade,
    )
    selected, lift = _select_features(examples, features)
    feature_rows = map_batches(
        examples,
        partial(_sparse_rows, selected),
        "doc_id long, grade int, importance double, columns array<long>, values array<double>",
    )
    sample = feature_rows.toArrow().sort_by("doc_id").combine_chunks()
    release(examples)
    grades = sample["grade"].to_numpy()
    if len(np.unique(grades)) < 2:
        return SeverityModel(
            selected, np.zeros(len(selected)), np.zeros(0), np.zeros(1)
        )

    (columns, offsets), (values, _) = (
        from_list_array(sample[n].chunk(0)) for n in ("columns", "values")
    )
    matrix = Sparse(
        parent_indices(np.diff(offsets)), columns, values, (len(grades), len(selected))
    )
    if split_flagged > 1 and grades.max() == 1:
        density = matrix.times(lift)
        cutoffs = np.quantile(
            density[grades == 1], np.arange(1, split_flagged) / split_flagged
        )
        grades = grades * (1 + np.searchsorted(cutoffs, density))
    levels, ranks = np.unique(grades, return_inverse=True)
    # Features with higher lift get weaker regularisation.
    fitted = fit_cumulative_link(
        matrix, ranks, sample["importance"].to_numpy(), 1 / lift**2
    )
    return SeverityModel(selected, *fitted, levels)


def score_severity(
    documents: DataFrame,
    model: SeverityModel,
    *,
    text_column: str = "text",
    output: str = "severity",
) -> DataFrame:
    """Score each document's full text and add the result as the struct column ``output``.

    The struct holds the ``expected`` severity, the median ``grade``, and ``toxic_chance``, the
    probability of a grade above 0. Text that is null, empty or has no words has no features and
    scores as clean. Rows are scored independently, so ids and duplicates do not matter and empty
    input gives empty output. Other columns pass through; an existing ``output`` is replaced.
    """
    return documents.withColumn(output, _severity_column(documents, model, text_column))


def drop_toxic(
    documents: DataFrame,
    model: SeverityModel,
    *,
    text_column: str = "text",
    cutoff: float = 0.5,
) -> DataFrame:
    """Keep documents whose ``toxic_chance`` is at most ``cutoff``. The schema is unchanged."""
    return documents.filter(
        _severity_column(documents, model, text_column)["toxic_chance"] <= cutoff
    )


def _valid_utf8(name: str) -> Column:
    return F.coalesce(F.make_valid_utf8(column(name)), F.lit("")).cast("binary")


def _severity_column(
    documents: DataFrame, model: SeverityModel, text_column: str
) -> Column:
    return_type = "struct<expected: double, grade: int, toxic_chance: double>"
    severity_udf = make_text_udf(
        documents.sparkSession, partial(_predict_severity, model), return_type
    )
    return severity_udf(_valid_utf8(text_column))


def _build_training_examples(
    texts: DataFrame, labels: DataFrame, max_per_grade: int
) -> DataFrame:
    graded = materialise(
        labels.filter("doc_id IS NOT NULL AND grade >= 0")
        .join(texts.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
    )
    counts = graded.groupBy("grade").count().collect()
    samples = (
        _sample_by_hash(graded.filter(F.col("grade") == grade), n, max_per_grade)
        for grade, n in counts
    )
    empty_sample = graded.limit(0).withColumn("importance", F.lit(1.0))
    sampled_labels = materialise(reduce(DataFrame.union, samples, empty_sample))
    sampled_texts = texts.join(F.broadcast(sampled_labels), "doc_id")
    longest = top_per_group(
        sampled_texts, ["doc_id"], [F.length("text").desc(), "text"], 1
    )
    examples = materialise(longest.select("doc_id", "grade", "importance", "text"))
    release(graded, sampled_labels)
    return examples


def _sample_by_hash(df: DataFrame, row_count: int, limit: int) -> DataFrame:
    """Sample the ``limit`` lowest-hash rows out of ``row_count``, adding an importance weight.

    Hashes are uniform, so a prefilter with a margin of ten standard deviations retains all of these
    rows while passing few extra rows to the sorting task, regardless of input size.
    """
    id_hash = F.xxhash64("doc_id")
    fraction = (limit + 10 * math.sqrt(limit) + 50) / row_count
    sample = (
        df.filter(id_hash / 2.0**64 + 0.5 <= fraction).orderBy(id_hash).limit(limit)
    )
    return sample.withColumn("importance", F.lit(max(row_count / limit, 1.0)))


def _select_features(
    examples: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most significant toxicity features, sorted by hash, and their log lift."""
    is_toxic = F.col("grade") > 0
    toxic_total, clean_total = examples.agg(
        F.count_if(is_toxic), F.count_if(~is_toxic)
    ).first()
    if not toxic_total or not clean_total:
        return np.zeros(0, np.uint64), np.zeros(0)

    def log_likelihood(hits: Column, total: int) -> Column:
        return sum(
            n * F.log(F.greatest(n, F.lit(1)) / total) for n in (hits, total - hits)
        )

    toxic, clean = F.col("toxic"), F.col("clean")
    per_class_ll = log_likelihood(toxic, toxic_total) + log_likelihood(
        clean, clean_total
    )
    lr_statistic = 2 * (
        per_class_ll - log_likelihood(toxic + clean, toxic_total + clean_total)
    )
    lift = F.log((toxic / toxic_total) / ((clean + 1) / (clean_total + 1)))
    top_features = (
        map_batches(examples, _count_features, "feature long, toxic long, clean long")
        .groupBy("feature")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .filter((lift > 0) & (lr_statistic >= _MIN_FEATURE_SCORE))
        .orderBy(lr_statistic.desc(), "feature")
        .limit(max_features)
        .select("feature", lift.alias("lift"))
        .toArrow()
    )
    features = top_features["feature"].to_numpy().view(np.uint64)
    order = np.argsort(features)
    return features[order], top_features["lift"].to_numpy()[order]


def _split_normalised_words(texts: list[bytes]) -> Words:
    lowered = pc.utf8_lower(pa.array(texts, pa.binary()).view(pa.string()))
    cleaned = pc.replace_substring_regex(lowered, _UNICODE_PUNCTUATION, " ").view(
        pa.binary()
    )
    return split_words(
        [text.translate(_PUNCTUATION_TO_SPACE) for text in cleaned.to_pylist()]
    )


def _feature_hashes(words: Words) -> Iterator[tuple[np.ndarray, int]]:
    """Yield ``(hashes, minimum word length)`` for whole words, then for each stem length."""
    yield words.hashes, 1
    for size in _STEM_BYTES:
        yield (words.first_bytes & PREFIX_MASKS[size]) * GOLDEN_GAMMA, size


def _feature_matrix(features: np.ndarray, texts: list[bytes]) -> Sparse:
    """Build a text-by-feature matrix of log-scaled frequencies. ``features`` must be sorted."""
    words = _split_normalised_words(texts)
    shift = 64 - _PREFILTER_BITS
    word_to_text = parent_indices(words.counts)
    width = len(features) or 1
    prefilter = np.zeros(2**_PREFILTER_BITS, bool)
    prefilter[features >> shift] = True
    matches = []
    for hashes, min_length in _feature_hashes(words):
        word_idx = np.flatnonzero(prefilter[(hashes >> shift).view(np.int64)])
        col_idx = np.searchsorted(features, hashes[word_idx]) % width
        is_match = (features[col_idx] == hashes[word_idx]) & (
            words.lengths[word_idx] >= min_length
        )
        matches.append(word_to_text[word_idx[is_match]] * width + col_idx[is_match])
    cells, counts = np.unique(np.concatenate(matches), return_counts=True)
    rows, columns = np.divmod(cells, width)
    rates = counts * _TYPICAL_WORD_COUNT / (words.counts[rows] + _TYPICAL_WORD_COUNT)
    return Sparse(rows, columns, np.log1p(rates), (len(texts), len(features)))


def _count_features(batches: Batches) -> Batches:
    """Count the toxic and clean texts containing each feature, per sub-batch."""
    for batch in batches:
        for row_slice in sub_batch_slices(batch["text"], 2 * SUB_BATCH_BYTES):
            words = _split_normalised_words(batch["text"][row_slice].to_pylist())
            word_to_text, is_toxic = (
                parent_indices(words.counts),
                batch["grade"][row_slice].to_numpy() > 0,
            )
            for hashes, min_length in _feature_hashes(words):
                long_enough = words.lengths >= min_length
                features, inverse = np.unique(hashes[long_enough], return_inverse=True)
                cells = np.sort(inverse * len(is_toxic) + word_to_text[long_enough])
                feature_idx, text_idx = np.divmod(
                    cells[np.diff(cells, prepend=-1) > 0], len(is_toxic)
                )
                toxic, clean = (
                    np.bincount(
                        feature_idx[class_mask[text_idx]], minlength=len(features)
                    )
                    for class_mask in (is_toxic, ~is_toxic)
                )
                counts = {
                    "feature": features.view(np.int64),
                    "toxic": toxic,
                    "clean": clean,
                }
                yield pa.record_batch(counts)


def _sparse_rows(features: np.ndarray, batches: Batches) -> Batches:
    for batch in batches:
        for row_slice in sub_batch_slices(batch["text"]):
            matrix = _feature_matrix(features, batch["text"][row_slice].to_pylist())
            offsets = np.searchsorted(matrix.rows, np.arange(matrix.shape[0] + 1))
            rows = batch[row_slice].drop_columns("text")
            rows = rows.append_column("columns", to_list_array(matrix.columns, offsets))
            yield rows.append_column("values", to_list_array(matrix.values, offsets))


def _predict_severity(model: SeverityModel, texts: list[bytes]) -> pa.Array:
    has_text = np.array(
        [bool(text.translate(_PUNCTUATION_TO_SPACE).strip()) for text in texts]
    )
    probs = model.chances(texts)
    median = model.grades[(np.cumsum(probs, axis=1) < 0.5).sum(axis=1)]
    fields = {
        "expected": probs @ model.grades * has_text,
        "grade": (median * has_text).astype(np.int32),
        "toxic_chance": probs @ (model.grades > 0) * has_text,
    }
    return pa.record_batch(fields).to_struct_array()
