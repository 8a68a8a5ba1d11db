"""Detection and masking of personal data (PII) using weak supervision.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on them (see
``labelers``). A single pass counts vote patterns over the whole corpus. From those counts,
expectation-maximisation estimates each labeler's reliability and each candidate's probability of
being a true positive. A logistic span classifier is trained on these soft labels, using the votes
and a few extra features that no labeler uses. It is applied as a column expression.

Texts are processed only by built-in Spark functions and are never shuffled.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.functions.columns import column
from fundlens.llm.labelers import ENTITY_TYPES, EntityType
from fundlens.llm.spans import find_matches, bind_once, replace_spans
from fundlens.llm.votes import (
    CLASS_PRIOR,
    estimate_reliabilities,
    fit_soft_label_regression,
    logit,
)

# Extra classifier features, each defined by a match field and the regex to test it against.
_FEATURE_PATTERNS = {
    "long": ("value", r"^.{14}"),
    "opens_sentence": ("before", r"(?:^|\n|[.!?] )\z"),
    "after_colon": ("before", r": ?\z"),
    "closes_clause": ("after", r"^(?:[\n.,;!?]|\z)"),
}


@dataclass(frozen=True)
class SpanModel:
    """Labeler reliabilities and classifier weights for each entity type.

    The weights are ordered as intercept, labeler votes, then extra features.
    """

    kinds: Sequence[EntityType]
    reliabilities: Mapping[str, Mapping[str, float]]
    weights: Mapping[str, Sequence[float]]


def fit_span_model(
    documents: DataFrame,
    entity_types: Sequence[EntityType] = ENTITY_TYPES,
    *,
    text_column: str = "text",
) -> SpanModel:
    """Fit a span model on all candidates in the corpus, without ground-truth labels.

    At most 16 * 3^labelers counts per entity type are collected to the driver. Null texts have no
    candidates, and duplicate rows are counted each time. An entity type with no candidates, as with
    empty input, keeps its prior labeler reliabilities.
    """
    trainable_types = [
        entity_type for entity_type in entity_types if entity_type.labelers
    ]

    def extract_features(entity_type: EntityType, matches: Column) -> Column:
        def to_feature_struct(match: Column) -> Column:
            features = F.array(*_match_features(entity_type, match)).alias("features")
            return F.struct(F.lit(entity_type.name).alias("kind"), features)

        return F.transform(matches, to_feature_struct)

    candidates = documents.select(
        F.inline(_flat_map_entity_types(text_column, trainable_types, extract_features))
    )
    pattern_counts = sorted(candidates.groupBy("kind", "features").count().collect())
    reliabilities, weights = {}, {}
    for entity_type in trainable_types:
        rows, num_labelers = [
            row for row in pattern_counts if row.kind == entity_type.name
        ], len(entity_type.labelers)
        counts = np.array([row["count"] for row in rows], float)
        features = np.array([row.features for row in rows]).reshape(
            -1, 1 + num_labelers + len(_FEATURE_PATTERNS)
        )
        reliability, soft_labels = estimate_reliabilities(
            features[:, 1 : 1 + num_labelers], counts
        )
        prior = logit(
            np.array([CLASS_PRIOR, *reliability, *[0.5] * len(_FEATURE_PATTERNS)])
        )
        reliabilities[entity_type.name] = dict(
            zip(entity_type.labelers, reliability.tolist(), strict=True)
        )
        weights[entity_type.name] = fit_soft_label_regression(
            features, soft_labels, counts, prior
        ).tolist()
    return SpanModel(entity_types, reliabilities, weights)


def find_personal_data(
    documents: DataFrame,
    model: SpanModel,
    *,
    text_column: str = "text",
    output: str = "spans",
) -> DataFrame:
    """Add an array column ``output`` with the personal data spans in each document's full text.

    A span has a ``kind``, a ``start`` and an exclusive ``end``, measured in code points. It is
    ``certain`` if it passes its entity type's strict validator; otherwise the classifier predicted
    it. Predicted spans of a type that has a validator get a suffix, as in ``cardlike``. Spans are
    ordered by the model's entity types and then by position. Spans of different types may overlap.

    A null or empty text has no spans. Rows are processed independently, so ids and duplicates have
    no effect, and empty input returns an empty result. Other columns pass through, but an existing
    ``output`` column is overwritten.
    """
    return documents.withColumn(output, _detect_spans(model, text_column))


def mask_personal_data(
    documents: DataFrame, model: SpanModel, *, text_column: str = "text"
) -> DataFrame:
    """Replace each detected span with a placeholder such as ``[EMAIL]``. Nulls are preserved."""
    masked = replace_spans(column(text_column), _detect_spans(model, text_column))
    return documents.withColumn(text_column, masked)


def _match_features(entity_type: EntityType, match: Column) -> list[Column]:
    extra_features = (
        match[field].rlike(pattern).cast("int")
        for field, pattern in _FEATURE_PATTERNS.values()
    )
    return [
        F.lit(1),
        *(labeler(match) for labeler in entity_type.labelers.values()),
        *extra_features,
    ]


def _flat_map_entity_types(
    text_column: str,
    entity_types: Sequence[EntityType],
    map_matches: Callable[[EntityType, Column], Column],
) -> Column:
    """Apply ``map_matches`` to each entity type's matches and concatenate the resulting arrays."""
    text = F.coalesce(column(text_column), F.lit(""))
    arrays = []
    for hint, group in groupby(entity_types, key=lambda entity_type: entity_type.hint):
        mapped = F.concat(
            *(
                map_matches(entity_type, find_matches(text, entity_type.pattern))
                for entity_type in group
            )
        )
        arrays.append(
            F.when(text.rlike(hint), mapped).otherwise(F.array()) if hint else mapped
        )
    return F.concat(*arrays)


def _detect_spans(model: SpanModel, text_column: str) -> Column:
    def classify_match(
        entity_type: EntityType, match: Column, is_certain: Column
    ) -> Column:
        label = F.when(is_certain, entity_type.name)
        if entity_type.labelers:
            terms = zip(
                model.weights[entity_type.name],
                _match_features(entity_type, match),
                strict=True,
            )
            score = sum(weight * feature for weight, feature in terms)
            label = label.when(
                score > 0,
                f"{entity_type.name}like" if entity_type.certain else entity_type.name,
            )
        offsets = (match[field].alias(field) for field in ("start", "end"))
        return F.struct(label.alias("kind"), *offsets, is_certain.alias("certain"))

    def select_accepted_spans(entity_type: EntityType, matches: Column) -> Column:
        def to_span(match: Column) -> Column:
            is_certain = (
                entity_type.certain(match["value"])
                if entity_type.certain
                else F.lit(False)
            )
            return bind_once(
                is_certain, lambda certain: classify_match(entity_type, match, certain)
            )

        return F.filter(
            F.transform(matches, to_span), lambda span: span["kind"].isNotNull()
        )

    return _flat_map_entity_types(text_column, model.kinds, select_accepted_spans)
