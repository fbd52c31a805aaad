"""Principal components of raw predictors.

The sample covariance matrix is one aggregation: a `covar_samp` per pair of columns, each a
mergeable running co-moment, so executors reduce their rows to d(d+1)/2 numbers and only the
d x d matrix (d = number of predictors, not rows) reaches the driver, where it is decomposed.
Projections are plain column arithmetic and run in generated code.

For wide vectors (hundreds of dimensions) `pyspark.ml.feature.PCA` computes the same matrix with
a tree aggregation of packed outer products; `embedding_spectrum` uses it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def covariance_matrix(df: DataFrame, columns: list[str]) -> tuple[np.ndarray, int]:
    """(sample covariance matrix, row count) of `columns` over `df`, in one pass."""
    d = len(columns)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    aggs = [F.count(F.lit(1)).alias("n")] + [
        F.covar_samp(F.col(columns[i]).cast("double"), F.col(columns[j]).cast("double")).alias(f"c{i}_{j}")
        for i, j in pairs
    ]
    row = df.agg(*aggs).first()
    cov = np.full((d, d), np.nan)
    for i, j in pairs:
        value = row[f"c{i}_{j}"]
        cov[i, j] = cov[j, i] = np.nan if value is None else value
    return cov, int(row["n"])


@dataclass
class Axes:
    """Leading principal axes: `loadings[k]` is the unit vector of the k-th largest eigenvalue."""

    features: list[str]
    eigenvalues: np.ndarray
    loadings: np.ndarray
    trace: float

    @property
    def explained(self) -> np.ndarray:
        return self.eigenvalues / self.trace

    def projection(self, k: int) -> Column:
        """Uncentred, unscaled dot product of axis k with a row's raw values."""
        terms = [F.lit(float(w)) * F.col(c).cast("double") for w, c in zip(self.loadings[k], self.features)]
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        return total


def signed(vectors: np.ndarray) -> np.ndarray:
    """Flip each row so that its entry of largest magnitude is positive."""
    out = vectors.copy()
    for k in range(out.shape[0]):
        if out[k, int(np.argmax(np.abs(out[k])))] < 0:
            out[k] = -out[k]
    return out


def principal_axes(cov: np.ndarray, features: list[str], k: int) -> Axes:
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1][:k]
    return Axes(features, values[order], signed(vectors[:, order].T), float(np.trace(cov)))


def fit_axes(df: DataFrame, features: list[str], k: int = 3) -> Axes:
    cov, _ = covariance_matrix(df, features)
    return principal_axes(cov, features, k)


def project(df: DataFrame, axes: Axes, key: str, prefix: str = "pc") -> DataFrame:
    return df.select(key, *[axes.projection(k).alias(f"{prefix}{k + 1}") for k in range(len(axes.loadings))])


def embedding_spectrum(vectors: DataFrame, column: str, k: int = 3) -> tuple[list[float], float]:
    """(k largest covariance eigenvalues, covariance trace) of an array<double> column."""
    as_vector = vectors.select(array_to_vector(F.col(column)).alias("v"))
    model = PCA(k=k, inputCol="v", outputCol="p").fit(as_vector)
    variances = as_vector.select(Summarizer.variance(F.col("v")).alias("var")).first()["var"].toArray()
    trace = float(np.sum(variances))
    explained = model.explainedVariance.toArray().tolist()
    return [e * trace for e in explained], trace
