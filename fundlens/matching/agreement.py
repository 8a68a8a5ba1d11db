"""Unsupervised model that scores whether two reports describe the same deal from field agreement.

Implements the Fellegi and Sunter (1969) model, fitted by expectation-maximisation. Reports of
different deals often agree on many fields, such as two investments in one round, so each such pair
type is a separate latent class. Spark counts the pairs per agreement pattern; fitting needs only
those counts, of which there are a few thousand at most.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELDS = ("company", "investor", "day", "amount", "stage", "sources")

# RESTATED is a systematic difference, such as a unit error, that rarely occurs by chance.
LEVELS = ("equal", "restated", "close", "different", "unknown")
EQUAL, RESTATED, CLOSE, DIFFERENT, UNKNOWN = range(len(LEVELS))

# Prior probability of each agreement level, per relation between the two values of a field.
# A prior of 0 stays 0, so reports with a DIFFERENT field are never classified as the same deal.
RELATION_PRIORS = {
    "retold": (0.7, 0.05, 0.1, 0.0, 0.15),
    "shared": (0.94, 0.005, 0.01, 0.005, 0.04),
    "other": (0.005, 0.005, 0.04, 0.9, 0.05),
    "unrelated": (0.4, 0.005, 0.005, 0.55, 0.04),
    "resent": (0.4, 0.005, 0.005, 0.55, 0.04),
}

# The relation of each field in each pair class. Classes with the same relation in a field share its
# parameters: how often one investor's two amounts are close by chance is learnt from co-investors.
PAIR_KINDS = {
    "same_deal": ("retold", "retold", "retold", "retold", "retold", "resent"),
    "second_ticket": ("shared", "shared", "shared", "other", "shared", "unrelated"),
    "co_investors": ("shared", "other", "shared", "other", "shared", "unrelated"),
    "follow_on": ("shared", "shared", "other", "unrelated", "other", "unrelated"),
    "same_day": ("other", "shared", "shared", "unrelated", "unrelated", "unrelated"),
    "same_amount": ("other", "shared", "other", "shared", "unrelated", "unrelated"),
}

_PRIOR_PAIRS = 20
_EM_ITERATIONS = 50

CLOSE_DAYS = 14
_CLOSE_RATIO = 1.02
MAX_REVISION_RATIO = 1.25


def agreement_levels(one: Column, other: Column) -> list[Column]:
    """Compare two structs of ``FIELDS`` and return one agreement level column per field.

    Names must be match keys, and ``sources`` is a bitmask of the sources that contain the report.
    """
    comparators = {
        "company": _compare_names,
        "investor": _compare_names,
        "day": _compare_days,
        "amount": _compare_amounts,
        "stage": _compare_labels,
        "sources": _compare_sources,
    }
    return [
        F.when(one[name].isNull() | other[name].isNull(), UNKNOWN)
        .otherwise(comparators[name](one[name], other[name]).otherwise(DIFFERENT))
        .alias(name)
        for name in FIELDS
    ]


def _compare_labels(one: Column, other: Column) -> Column:
    is_prefix = one.startswith(other) | other.startswith(one)
    return F.when(one == other, EQUAL).when(is_prefix, RESTATED)


def _compare_names(one: Column, other: Column) -> Column:
    return _compare_labels(one, other).when(F.levenshtein(one, other, 2) >= 0, CLOSE)


def _compare_days(one: Column, other: Column) -> Column:
    is_swapped = (
        (F.year(one) == F.year(other))
        & (F.month(one) == F.day(other))
        & (F.day(one) == F.month(other))
    )
    is_close = F.abs(F.datediff(one, other)) <= CLOSE_DAYS
    return F.when(one == other, EQUAL).when(is_swapped, RESTATED).when(is_close, CLOSE)


def _compare_amounts(one: Column, other: Column) -> Column:
    """Compare two amounts, ignoring differences below 1 because some sources truncate cents."""
    ratio = F.greatest(one, other) / F.least(one, other)
    is_unit_error = F.round(F.log10(ratio), 4).isin(2.0, 3.0)
    is_raised, is_lowered = (
        F.abs(pct - F.rint(pct)) < 1e-3 for pct in (100 * ratio, 100 / ratio)
    )
    is_whole_percent_revision = (ratio <= MAX_REVISION_RATIO) & (is_raised | is_lowered)
    return (
        F.when(F.abs(one - other) < 1, EQUAL)
        .when(is_unit_error | is_whole_percent_revision, RESTATED)
        .when(ratio <= _CLOSE_RATIO, CLOSE)
    )


def _compare_sources(one: Column, other: Column) -> Column:
    return F.when(one.bitwiseAND(other) != 0, EQUAL)


@dataclass(frozen=True)
class AgreementModel:
    """Mixture weight and per-field agreement level probabilities for each pair class."""

    shares: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(cls, candidate_pairs: DataFrame) -> "AgreementModel":
        """Fit the model on candidate pairs that have the ``agreement_levels`` columns."""
        patterns = sorted(candidate_pairs.groupBy(*FIELDS).count().collect())
        table = np.array(patterns, dtype=np.int64).reshape(-1, len(FIELDS) + 1)
        observed = table[:, :-1, None] == np.arange(len(LEVELS))
        pair_counts = table[:, -1:]

        # Axes: p for patterns, k and j for pair classes, f for fields, l for levels.
        relations = np.array(list(PAIR_KINDS.values()))
        is_tied = relations[:, None] == relations
        probs = prior = np.array(
            [[RELATION_PRIORS[name] for name in kind] for kind in relations]
        )
        weights = np.full(len(PAIR_KINDS), 1 / len(PAIR_KINDS))
        for _ in range(_EM_ITERATIONS):
            likelihoods = np.einsum("pfl,kfl->pkf", observed, probs).prod(axis=-1)
            expected_counts = pair_counts * _normalise_weights(weights * likelihoods)
            weights = _normalise_weights(expected_counts.sum(axis=0) + _PRIOR_PAIRS)
            level_counts = np.einsum(
                "kjf,pj,pfl->kfl", is_tied, expected_counts, observed
            )
            probs = _normalise_weights(level_counts + _PRIOR_PAIRS * prior)
        return cls(weights, probs)

    def match_probability(self) -> Column:
        """Return the probability that a pair is one deal, from its ``agreement_levels`` columns."""
        joint = []
        for weight, probs in zip(
            self.shares.tolist(), self.chances.tolist(), strict=True
        ):
            by_field = zip(FIELDS, probs, strict=True)
            joint.append(
                weight
                * math.prod(F.lit(levels)[F.col(name)] for name, levels in by_field)
            )
        return joint[0] / sum(joint)

    def describe(self) -> dict:
        """Return the fitted parameters as a dict to store with the results."""
        params = zip(
            PAIR_KINDS, self.shares.tolist(), self.chances.tolist(), strict=True
        )
        kinds = {
            kind: {"share": weight, **dict(zip(FIELDS, probs, strict=True))}
            for kind, weight, probs in params
        }
        return {"levels": LEVELS, "kinds": kinds}


def _normalise_weights(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)
