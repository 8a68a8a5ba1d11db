"""Shared validation and normalisation helpers for embedding operators."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.functions.columns import column, is_finite


def select_valid_vectors(
    embeddings: DataFrame, id_column: str, vector_column: str, *extra_columns: Column
) -> DataFrame:
    """Select ``vec_id`` and ``vector`` for rows with a non-null id and a finite non-zero vector."""
    vector = F.col("vector")
    return embeddings.select(
        column(id_column).cast("long").alias("vec_id"),
        column(vector_column).alias("vector"),
        *extra_columns
    ).filter(
        F.col("vec_id").isNotNull()
        & F.forall(vector, is_finite)
        & F.exists(vector, lambda component: component != 0)
    )


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero vectors to unit length along the last axis, in double precision."""
    scaled = vectors.astype(np.float64)
    scaled /= np.abs(scaled).max(axis=-1, keepdims=True)
    scaled /= np.sqrt(np.einsum("...i,...i->...", scaled, scaled))[..., None]
    return scaled
