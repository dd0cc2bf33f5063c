"""Collaborative filtering to recommend brands that a customer has not purchased yet."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.runtime import materialize

_RIDGE_PER_CUSTOMER = 0.1
_POWER_ITERATIONS = 3
_CELLS_PER_BATCH = 1 << 21


def recommend_brands(
    purchases: DataFrame,
    count: int = 3,
    rank: int = 64,
    max_model_bytes: int = 256 << 20,
) -> DataFrame:
    """Return each customer's top ``count`` brands from ``purchases`` that they have not bought, ranked by ``place``.

    The model is a ridge regression of each brand on all others (Steck, "Embarrassingly shallow autoencoders for sparse
    data", 2019), restricted to the top ``rank`` eigenvectors of the brand co-occurrence matrix. Subspace iteration
    finds them in a few passes over the customers, without generating brand pairs. Each task receives ``rank`` factors
    per brand and scores its own partition. Raises ``ValueError`` if the model would exceed ``max_model_bytes``, which
    is about half a million brands with the defaults.
    """
    customers = materialize(
        purchases.groupBy("customer_id", "brand_id")
        .agg(F.log1p(F.count("*")).alias("liking"))
        .groupBy("customer_id")
        .agg(F.collect_list(F.struct("brand_id", "liking")).alias("bought"))
    )
    catalogue = materialize(
        customers.select(F.explode("bought.brand_id").alias("brand_id")).distinct()
    )
    if catalogue.count() * rank * 8 > max_model_bytes:
        raise ValueError(
            "The model would be too large to send to the tasks: lower rank or raise max_model_bytes"
        )
    brands = np.sort(catalogue.toArrow()["brand_id"].to_numpy())

    subspace = np.random.default_rng(0).normal(size=(len(brands), rank))
    for _ in range(_POWER_ITERATIONS + 1):
        basis = np.linalg.qr(subspace).Q
        subspace = _multiply_by_cooccurrence(customers, brands, basis)
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ subspace)
    eigenvalues = np.maximum(eigenvalues, 0)
    factors = (
        basis
        @ eigenvectors
        * np.sqrt(eigenvalues / (eigenvalues + _RIDGE_PER_CUSTOMER * customers.count()))
    )
    recommend = partial(_rank_unpurchased_brands, brands, factors, count)
    return customers.mapInArrow(
        recommend, "customer_id bigint, place int, brand_id bigint"
    )


def _multiply_by_cooccurrence(
    customers: DataFrame, brands: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Multiply the brand co-occurrence matrix by ``basis`` without materializing the matrix."""

    def multiply_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros_like(basis)
        for ids, rows, columns, _ in _iter_purchase_batches(batches, brands):
            np.add.at(product, columns, _sums(len(ids), rows, basis[columns])[rows])
        indices = np.flatnonzero(product)
        yield pa.record_batch({"cell": indices, "value": product.ravel()[indices]})

    partial_products = customers.mapInArrow(
        multiply_partition, "cell bigint, value double"
    )
    indices, values = (
        column.to_numpy()
        for column in partial_products.groupBy("cell").sum("value").toArrow().columns
    )
    return np.bincount(indices, values, basis.size).reshape(basis.shape)


def _rank_unpurchased_brands(
    brands: np.ndarray,
    factors: np.ndarray,
    count: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Dividing by (1 - self-weight) gives the zero-diagonal solution, in which a brand cannot predict itself.
    weights = factors.T / (1 - (factors**2).sum(axis=1))
    for ids, rows, columns, affinity in _iter_purchase_batches(batches, brands):
        scores = (
            _sums(len(ids), rows, factors[columns] * affinity[:, None]) @ weights
        ).round(9)
        scores[rows, columns] = -np.inf
        for rank in range(1, count + 1):
            best = scores.argmax(axis=1)
            valid = np.flatnonzero(np.isfinite(scores.max(axis=1)))
            scores[valid, best[valid]] = -np.inf
            ranks = np.full(len(valid), rank, np.int32)
            yield pa.record_batch(
                {
                    "customer_id": ids.take(valid),
                    "place": ranks,
                    "brand_id": brands[best[valid]],
                }
            )


def _iter_purchase_batches(
    batches: Iterable[pa.RecordBatch], brands: np.ndarray
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield chunks of customers small enough to score against all brands.

    Each chunk holds the customer ids and each purchase's row index, brand index and affinity (``liking``).
    """
    chunk_size = max(_CELLS_PER_BATCH // max(len(brands), 1), 1)
    for batch in batches:
        for chunk in (
            batch.slice(start, chunk_size) for start in range(0, len(batch), chunk_size)
        ):
            brand_ids, affinity = (
                column.to_numpy() for column in chunk["bought"].flatten().flatten()
            )
            rows = np.repeat(
                np.arange(len(chunk)), chunk["bought"].value_lengths().to_numpy()
            )
            yield chunk["customer_id"], rows, np.searchsorted(
                brands, brand_ids
            ), affinity


def _sums(count: int, rows: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Sum ``vectors`` per customer. ``rows`` must be sorted and include each of the ``count`` customers."""
    return np.add.reduceat(vectors, np.searchsorted(rows, np.arange(count)))
