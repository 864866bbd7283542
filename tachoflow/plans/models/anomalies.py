"""Detect windows whose combination of speed, engine temperature and reporting rate is anomalous for the fleet."""

from collections.abc import Iterable
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, covar_pop, lit, log

from tachoflow.operators.metrics import combine_by_key
from tachoflow.session import materialize
from tachoflow.sources.tables import read_stored_gold

# The 99th percentile of the chi-squared distribution with three degrees of freedom.
ANOMALY_THRESHOLD = 11.345

# A correlation matrix with an eigenvalue below this is numerically singular.
MIN_EIGENVALUE = 1e-12


def window_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a fleet-wide baseline on the three gold metrics and compute an anomaly score for each window."""
    return compute_anomaly_scores(read_stored_gold(spark, data_dir).values())


def compute_anomaly_scores(
    gold: Iterable[DataFrame], threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Compute the squared Mahalanobis distance from the fleet mean for each window present in all gold tables.

    Event counts are log-transformed. If the feature covariance matrix is singular, all scores are null.
    """
    features = [col("avg_speed"), col("max_engine_temp"), log("event_count")]
    window_metrics = materialize(combine_by_key(gold).dropna())
    score = _squared_mahalanobis(window_metrics, features)
    return window_metrics.select(
        "vehicle_id",
        "window_start",
        score.alias("score"),
        (score > threshold).alias("is_anomaly"),
    )


def _squared_mahalanobis(df: DataFrame, features: list[Column]) -> Column:
    """Estimate the mean and covariance in one aggregation and return the squared distance as a column expression."""
    means, covariances = df.agg(
        array(*[avg(feature) for feature in features]),
        array(*[covar_pop(x, y) for x, y in product(features, features)]),
    ).first()
    whitening_matrix = _compute_whitening_matrix(
        np.array(covariances, dtype=float).reshape(len(features), -1)
    )
    if whitening_matrix is None:
        return lit(None).cast("double")
    centred = [feature - mean for feature, mean in zip(features, means, strict=True)]
    whitened = [
        sum(value * weight for value, weight in zip(centred, weights, strict=True))
        for weights in whitening_matrix.tolist()
    ]
    return sum(component * component for component in whitened)


def _compute_whitening_matrix(covariance: np.ndarray) -> np.ndarray | None:
    """Return the matrix that maps centred features to uncorrelated, unit-variance ones, or None if none exists.

    Uses the correlation matrix so that the singularity check is independent of feature scale.
    """
    stddevs = np.sqrt(np.diag(covariance))
    if not np.isfinite(covariance).all() or not stddevs.all():
        return None
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(stddevs, stddevs))
    if eigenvalues.min() < MIN_EIGENVALUE:
        return None
    return (eigenvectors / np.sqrt(eigenvalues)).T / stddevs
